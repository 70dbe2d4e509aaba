import random

from tagloom.llm import simhash
from tagloom.llm.components import components


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in range(1, 7):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints] + [0, -1, 1, -(1 << 63)]
    signed = sorted(set(signed))
    for distance in (1, 4):
        expected = {(a, b) for a in signed for b in signed
                    if a > b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 130)] + [(50, i) for i in range(60, 70)] + [(7, 7), (8, 9), (9, 8)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = sorted({n for a, b in edges if a != b for n in (a, b)})
    both = set(edges) | {(b, a) for a, b in edges}
    expected = brute_components(nodes, lambda a, b: (a, b) in both)
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_documents(spark):
    words = [f"w{i}" for i in range(300)]
    near = words[:150] + ["changed"] + words[151:]
    rows = [(5, " ".join(words), 1), (3, " ".join(near).upper(), 1), (9, None, 1), (8, "", 2), (7, " \n ", None),
            (6, "One two", 1), (6, "One two", 1), (2, "something else entirely with words", 4), (None, "one  two", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 6), (2, 2), (3, 3), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 7)]
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [2, 3, 6, 7]
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_unrelated_texts_that_share_an_id_both_stay(spark):
    first, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    documents = spark.createDataFrame([(3, first), (5, first), (5, other), (None, first), (None, "alone here")],
                                      "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(documents).collect()) == sorted(
        [first, other, "alone here"])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash
    text = "a B c a b C a b c"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint(text) == expected


def test_no_table_of_the_corpus_is_gathered_in_the_driver(spark, capsys):
    documents = spark.createDataFrame([(i, f"text {i // 2} of a few words") for i in range(20)], "doc_id long, text string")
    simhash.near_duplicates(documents).explain()
    simhash.drop_near_duplicates(documents).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
