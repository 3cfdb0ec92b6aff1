"""Corrected files replace what the saved register has of them, also after a stop."""

import dataclasses

import pytest
from compare import canonical_rows

from regiscope.plans import deliveries, territory
from regiscope.operators.lookups import checked_lookup
from regiscope.plans.register import REGISTER_SCHEMA, register_with_lookups
from regiscope.sources.tables import LAYOUT_C_SCHEMA, RegisterSources


def _record(path, commune, weight=1, deleted=False):
    return (path, "53", "29", commune, "1105Z", "00", "A", weight, "0003", deleted)


@pytest.fixture()
def deliver(spark, small_dir, scratch):
    """Save records as one delivery into a register of the test's own; returns that register's rows."""
    lookups = RegisterSources.from_folder(spark, small_dir, layouts=False)

    def save(*records, files=None):
        layout = spark.createDataFrame(list(records), LAYOUT_C_SCHEMA)
        listed = None if files is None else spark.createDataFrame([(f,) for f in files], "source_file string")
        deliveries.save_delivery(spark, dataclasses.replace(lookups, layouts=(layout,)), f"{scratch}/saved", listed)
        return rows()

    def rows():
        return sorted((r.source_file, r.COM, r.FREQ) for r in deliveries.read_saved_register(spark, f"{scratch}/saved").collect())

    save.rows = rows
    return save


FIRST, OTHER = "/in/a/estab_rep_2016.dbf", "/in/b/estab_rep_2016.dbf"


def test_only_redelivered_files_change(deliver):
    deliver(_record(FIRST, "29019"), _record(FIRST, "29019"), _record(OTHER, "29232"))
    expected = [(FIRST, "29019", 7), (OTHER, "29232", 1)]
    assert deliver(_record(FIRST, "29019", 7)) == expected
    assert deliver(_record(FIRST, "29019", 7)) == expected


def test_file_whose_records_are_all_deleted_loses_its_rows(deliver):
    deliver(_record(FIRST, "29019"), _record(OTHER, "29232"))
    assert deliver(_record(FIRST, "29019", deleted=True)) == [(OTHER, "29232", 1)]


def test_listed_file_without_any_record_loses_its_rows(deliver):
    deliver(_record(FIRST, "29019"), _record(OTHER, "29232"))
    assert deliver(_record(OTHER, "29233"), files=[FIRST, OTHER]) == [(OTHER, "29233", 1)]


def test_stopped_delivery_changes_nothing_until_it_is_saved_again(deliver, monkeypatch):
    before = deliver(_record(FIRST, "29019"), _record(OTHER, "29232"))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(deliveries, "clean_register", stop)  # the list of files is written by then
        deliver(_record(FIRST, "29019", 7))
    assert deliver.rows() == before
    assert deliver(_record(FIRST, "29019", 7)) == [(FIRST, "29019", 7), (OTHER, "29232", 1)]


def test_territory_is_filled_only_where_all_other_rows_agree(spark):
    def row(com, dep, region):
        return ("estab_rep_2017", region, dep, com, "1105Z", "00", "A", 1, "2017", region, None)

    given = [
        row("29019", "29", "53"), row("29019", None, None),  # both follow from the row before
        row("35238", "35", "53"), row("35238", "22", "53"), row("35238", None, "53"),  # two departments
        row("44109", "44", "52"), row("44110", "44", "53"), row("44109", None, None),  # two regions
        row(None, None, None),
    ]
    names = checked_lookup("region_names", spark.createDataFrame([("53", "Bretagne")], "code string, nom string"), "code")
    found = territory.repair_territory(spark.createDataFrame(given, REGISTER_SCHEMA), names)
    repaired = {(r.COM, r.DEP, r.REGION_OK, r.NOM_REGION) for r in found.where("repaired").collect()}
    assert repaired == {("29019", "29", "53", "Bretagne"), ("44109", "44", None, None)}
    left = {(r.COM, r.DEP, r.REGION_OK) for r in found.where("DEP IS NULL OR REGION_OK IS NULL").collect()}
    assert left == {("35238", None, "53"), ("44109", "44", None), (None, None, None)}
    assert found.count() == len(given)


def test_territory_is_repaired_in_one_reading_of_the_register(spark, small_dir, scratch):
    register, lookups = register_with_lookups(spark, small_dir)
    codes = territory.territorial_codes(RegisterSources.from_folder(spark, small_dir), lookups["crosswalk_codes"])
    assert canonical_rows(codes.collect()) == canonical_rows(register.select("COM", "DEP", "REGION_OK").distinct().collect())
    register.write.parquet(f"{scratch}/register")
    codes.write.parquet(f"{scratch}/codes")
    saved, codes = (spark.read.parquet(f"{scratch}/{name}") for name in ("register", "codes"))
    found = territory.repair_territory(saved, lookups["region_names"], codes)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "fichier" in line for line in plan.splitlines()) == 1
    assert "SortMergeJoin" not in plan
    assert found.count() == saved.count()
