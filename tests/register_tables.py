"""Writes small register tables with made-up records."""

from regiscope.sources.tables import TABLE_SCHEMAS


def write_tables(spark, folder, records, **lookups):
    """``records`` are (year, region, department, commune, activity, size band, craft marker, weight), all in one layout."""
    layout = [(f"/p/estab_rep_{year}.dbf", *row[:-1], None if row[-1] is None else float(row[-1]), None, False) for year, *row in records]
    for name, rows in (dict.fromkeys(TABLE_SCHEMAS, []) | {"estab_layout_a": layout} | lookups).items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
