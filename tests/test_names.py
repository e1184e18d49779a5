"""Neighbourhood names in the lookup's spelling, checked on names written for the test."""

import unicodedata
from staylens.operators import names
from tests.frames import assert_same_rows


def repaired(spark, landed, lookup):
    listings = spark.createDataFrame([(k, n, "own") for k, n in enumerate(landed)], "id int, neighbourhood_cleansed string, neighbourhood string")
    found = names.repaired_names(listings, spark.createDataFrame([(n,) for n in lookup], "neighbourhood string"))
    return listings, found


def test_names_match_but_for_case_outer_space_and_unicode_form(spark):
    decomposed = unicodedata.normalize("NFD", "Café Plein")
    cases = {
        "Oost": ("Oost", True), " OOST \t": ("Oost", True), decomposed: ("Café Plein", True), "CAFÉ PLEIN ": ("Café Plein", True),
        "Cafe Plein": ("Cafe Plein", False), "Café  Plein": ("Café  Plein", False), "": ("", False), None: (None, False),
        "west": ("west", True), "West": ("West", True), "wEST": ("WEST", True),
    }
    landed = [*cases, "Oost"]
    _, found = repaired(spark, landed, ["Oost", "Café Plein", "west", "West", "WEST", None])
    rows = {(r["listing"]["id"]): (r["neighbourhood"], r["matched"]) for r in found.collect()}
    assert rows == {k: cases[n] for k, n in enumerate(landed)}


def test_only_the_name_changes_and_repairing_again_changes_nothing(spark):
    listings, found = repaired(spark, ["OOST", "oost ", "Noord"], ["Oost"])
    lookup = spark.createDataFrame([("Oost",)], "neighbourhood string")
    once = names.with_repaired_names(found)
    assert once.schema == listings.schema
    assert sorted(map(tuple, once.collect())) == [(0, "Oost", "own"), (1, "Oost", "own"), (2, "Noord", "own")]
    again = names.with_repaired_names(names.repaired_names(once, lookup))
    assert_same_rows(again.toPandas(), once.toPandas())
