import random

from lotbook.operators.components import connected_components
from lotbook.operators.households import households
from lotbook.sources.xlsx import workbook_rows


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(7, 7), (None, 3)]
    label = {n: n for pair in links for n in pair if n is not None}
    for _ in label:
        for a, b in links:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in label.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_two_thousand_recipients_is_one_household(spark):
    pairs = spark.range(2000).selectExpr("explode(array(id, id + 1)) as address", "format_string('%05d', pmod(id * 7919, 2000)) as recipient")
    found = households(pairs.selectExpr("recipient", "cast(address as string) as address")).collect()
    assert len(found) == 2000 and {(r.household, r.size, r.addresses) for r in found} == {("00000", 2000, 2001)}


def test_unreadable_workbooks_are_named(spark):
    found = workbook_rows(spark.createDataFrame([("a", None), ("b", b"PK no workbook")], "path string, content binary")).collect()
    assert {r.path: r.row_no for r in found} == {"a": None, "b": None} and all(r.unreadable for r in found)
