"""Tests that record linkage finds every matching spelling variant without shuffling all variants.

All names are synthetic.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from crossfoot.models.linkage import link_records
from crossfoot.operators.spellings import find_matching_variants
from crossfoot.presets import ACTORS
from crossfoot.session import scoped_settings
from tests.support import timestamp_at_offset, make_dataframe, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def join_non_null(texts) -> str:
    return "\t".join(text for text in texts if text is not None)


def near(texts) -> set[str]:
    joined_text = join_non_null(texts)
    return {joined_text[:n] + joined_text[n + 1 :] for n in range(len(joined_text) + 1)}


def get_truncated_variants(texts) -> set[str]:
    return {
        join_non_null(
            [*texts[:index], (text or "")[:prefix_length], *texts[index + 1 :]]
        )
        for index, text in enumerate(texts)
        for prefix_length in range(len(text or "") + 1)
    }


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("width", [1, 2, 3])
def test_variant_search_matches_brute_force(spark, width):
    rng = random.Random(width)
    columns = [f"text{n}" for n in range(width)]

    def random_text() -> str | None:
        value = "".join(rng.choices("abc𠮷", k=rng.randint(0, 7)))
        return rng.choices([value, "common", None], [16, 3, 1])[0]

    rows = [[random_text() for _ in columns] for _ in range(600)]
    query_rows = [
        [t and rng.choice([t, t, t[1:], t[:2]]) for t in row] for row in rows[::2]
    ]
    query_variants = set().union(*map(near, query_rows))
    matches = [
        (n, variant)
        for n, row in enumerate(rows)
        for variant in (near(row) | get_truncated_variants(row)) & query_variants
    ]
    expected_df = spark.createDataFrame(matches, "id int, text string").select(
        "id", F.xxhash64("text")
    )

    schema = ", ".join(f"{name} string" for name in columns)
    candidates_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], f"id int, {schema}"
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        actual_df = find_matching_variants(
            candidates_df, columns, spark.createDataFrame(query_rows, schema)
        )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_linkage_does_not_shuffle_every_variant(spark, workspace):
    rng, num_rows = random.Random(0), 5000

    def random_name() -> str:
        return "".join(rng.choices(ascii_lowercase, k=25))

    source_rows = [
        (n, random_name(), random_name(), timestamp_at_offset(minutes=n * (n % 5 > 0)))
        for n in range(num_rows)
    ]
    misspelled_rows = [
        (num_rows + n, first_name[1:], *rest)
        for n, first_name, *rest in source_rows[:100]
    ]
    input_dfs = make_dataframe("actor", source_rows), make_dataframe(
        "actor", source_rows + misspelled_rows
    )
    baseline_bytes = get_shuffle_write_bytes(spark)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        links = collect_sorted_rows(
            link_records(workspace, *input_dfs, ACTORS), "target_id", "source_id"
        )
    assert links == [(num_rows + n, n) for n in range(100)]
    # Each row has about 100 variants, at 16 bytes per variant including the row ID.
    assert 0 < get_shuffle_write_bytes(spark) - baseline_bytes < 1200 * num_rows
