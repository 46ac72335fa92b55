"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` holds the labelled training data for the filters and the benchmark. The first four stages
only filter rows and preserve any extra columns. The first stage drops null and empty texts and the
third drops duplicate rows. Empty input produces empty output.

`spark-submit corpus_pipeline.py FOLDER OUTPUT` persists the stage outputs and token sequences.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.llm import queries
from crossfoot.llm.batches import use_small_batches
from crossfoot.llm.decontamination import drop_contaminated
from crossfoot.llm.model_files import ModelStore
from crossfoot.llm.near_duplicates import drop_near_duplicates
from crossfoot.llm.quality_rules import QualityRules, drop_low_quality
from crossfoot.llm.toxicity import ToxicityModel, drop_toxic
from crossfoot.session import build_session
from crossfoot.sources.scratch import materialize_with_shuffle_cleanup
from crossfoot.sources.stored import StoredTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    return drop_low_quality(docs, queries.learned_quality_rules(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position of each piece."""
    return queries.get_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def build_training_set(
    spark: SparkSession, sf_dir: str, location: str, models: str | None = None
) -> dict[str, DataFrame]:
    """Write each filter stage's output, the packed `sequences` and the `removed` audit table.

    Each table is written atomically under `location`. A rerun resumes after the last completed
    table, so use a new location for each corpus.

    Filter models are saved in the `models` directory, which defaults to a path under `location`.
    Existing models are reused without refitting, so later corpora need no labels.
    """
    model_store = ModelStore(spark, models or f"{location}/models")
    fit_rules = partial(queries.learned_quality_rules, spark, sf_dir)
    fit_toxicity = partial(queries.toxicity_model, spark, sf_dir)
    filters = {
        name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES[:-1]
    }
    filters["quality_rules"] = lambda docs: drop_low_quality(
        docs, model_store.load_or_fit(QualityRules, fit_rules)
    )
    filters["toxicity"] = lambda docs: drop_toxic(
        docs, model_store.load_or_fit(ToxicityModel, fit_toxicity)
    )

    def load_or_run(
        name: str, stage: Callable[[DataFrame], DataFrame], docs: DataFrame
    ) -> DataFrame:
        table = StoredTable(spark, f"{location}/{name}")
        if not table.exists():
            with use_small_batches(spark):
                table.create(stage(docs))
        return table.read()

    corpus = docs = queries.read_table(spark, sf_dir, "documents")
    stage_outputs = {}
    for name, stage in filters.items():
        docs = stage_outputs[name] = load_or_run(name, stage, docs)
    return stage_outputs | {
        "sequences": load_or_run("sequences", _build_sequences, docs),
        "removed": load_or_run(
            "removed", partial(removed_documents, kept=stage_outputs), corpus
        ),
    }


def removed_documents(docs: DataFrame, kept: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `rows` removed per `doc_id` and `stage`, given the ordered stage outputs in `kept`.

    Only the ID column is read. Null is treated as an ID, and IDs with no removed rows are omitted.
    """
    id_dfs = [
        df.select("doc_id", F.lit(stage_index).alias("stages_done"))
        for stage_index, df in enumerate([docs, *kept.values()])
    ]
    row_counts = [
        F.count_if(F.col("stages_done") == stage_index)
        for stage_index in range(len(id_dfs))
    ]
    removed_counts = [
        F.struct(F.lit(name).alias("stage"), (before - after).alias("rows"))
        for name, before, after in zip(kept, row_counts, row_counts[1:])
    ]
    counts_df = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("doc_id")
        .agg(F.array(*removed_counts).alias("losses"))
    )
    return counts_df.select("doc_id", F.inline("losses")).filter(F.col("rows") > 0)


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a training set and print the row count of each table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="shared folder for the results; reuse it to resume a run"
    )
    parser.add_argument(
        "--models", help="an earlier run's models folder, in place of labels"
    )
    options = parser.parse_args(arguments)
    tables = build_training_set(
        build_session(), options.folder, options.output, options.models
    )
    for name, df in tables.items():
        print(f"{name}: {df.count()}")


def _build_sequences(docs: DataFrame) -> DataFrame:
    return queries.pack_for_training(docs).sequences()


if __name__ == "__main__":
    main()
