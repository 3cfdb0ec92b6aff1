import itertools
import random

from regiscope.llm import decontaminate


def most_equal_words(item, words, window=13):
    """The largest number of equal words in any stretch of ``window`` words, laying the item at every place."""
    size, best = min(window, len(item)), 0
    for shift in range(-len(item) + 1, len(words)):
        same = [0 <= i + shift < len(words) and words[i + shift] == word for i, word in enumerate(item)]
        best = max(best, *(sum(same[i : i + size]) for i in range(len(item) - size + 1)))
    return best


def test_matches_brute_force_up_to_two_replaced_words(table):
    # Made-up words; passages of the benchmark with some words replaced.
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(3000))
    items = {k: [word() for _ in range(rng.randrange(13, 40))] for k in range(12)}
    docs = {}
    for doc in range(150):
        item = items[rng.randrange(12)]
        at = rng.randrange(len(item) - 12)
        passage = item[at : at + 13]
        for place in rng.sample(range(13), rng.randrange(6)):
            passage[place] = "other"
        docs[doc] = [word() for _ in range(rng.randrange(30))] + passage * (doc % 3 > 0) + [word() for _ in range(rng.randrange(30))]
    found = decontaminate.contaminated_documents(
        table([(k, " ".join(w).upper() + ".") for k, w in docs.items()], "doc_id long, text string"),
        table([(k, ", ".join(w)) for k, w in items.items()], "item_id long, text string"),
    ).collect()
    expected = {(d, i): n for d, words in docs.items() for i, item in items.items() if (n := most_equal_words(item, words)) >= 11}
    assert expected and {(r.doc_id, r.benchmark_item): r.equal_words for r in found} == expected


def test_short_items_are_found_with_every_allowed_replacement(table):
    # Made-up words. Four of five words must agree, so up to two of these may differ.
    items = {size: [f"i{size}w{k}" for k in range(size)] for size in range(5, 14)}
    docs, expected = [], {}
    for size, item in items.items():
        for replaced in range(4):
            for places in itertools.combinations(range(size), replaced):
                words = ["other" if k in places else word for k, word in enumerate(item)]
                if 5 * (size - replaced) >= 4 * size:
                    expected[len(docs), size] = (size - replaced, size, 2)
                docs.append((len(docs), " ".join(["some", "words", *words, "end"])))
    found = decontaminate.contaminated_documents(
        table(docs, "doc_id long, text string"), table([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.benchmark_item): (r.equal_words, r.compared_words, r.first_word) for r in found} == expected


def test_odd_rows(table):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = [(1, passage, 0), (1, passage, 0), (2, None, 0), (3, "", 0), (None, passage, 0), (4, "w1 w2", 0), (5, "x " * 50_000 + passage, 0)]
    benchmark = [(8, passage, 0), (8, passage, 0), (9, None, 0), (10, "", 0), (11, "w1 w2", 0)]
    docs, benchmark = table(docs, "doc_id long, text string, item int"), table(benchmark, "item_id long, text string, doc int")
    found = decontaminate.contaminated_documents(docs, benchmark)
    assert sorted((r.doc_id, r.benchmark_item, r.first_word) for r in found.collect()) == [(1, 8, 0), (4, 11, 0), (5, 8, 50_000)]
    assert decontaminate.contaminated_documents(docs.filter("false"), benchmark).count() == 0
    assert decontaminate.contaminated_documents(docs, benchmark.filter("false")).count() == 0


def test_very_short_items_must_be_the_whole_document(table):
    docs = [(1, "Yes."), (2, "Yes, that is what they said."), (3, "Yes yes"), (4, "Said they:\nYes"), (5, "in the end"), (6, "In the end, all was well")]
    benchmark = table([(1, "yes"), (2, "In the end."), (3, "one two three four")], "item_id long, text string")
    found = decontaminate.contaminated_documents(table(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.benchmark_item, r.equal_words, r.compared_words) for r in found) == [(1, 1, 1, 1), (5, 2, 3, 3)]
