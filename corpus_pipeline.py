"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the previous stage's output and the directory containing the other input tables.
All stages except the last preserve the document schema.

    python corpus_pipeline.py FOLDER OUTPUT [--redact]
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.decontamination import drop_contaminated
from emberline.llm.mixing import mix_sources
from emberline.llm.personal_data import redact_personal_data
from emberline.llm.queries import (
    MIX_CONFIG,
    NUM_SHARDS,
    read_corpus_table,
    train_toxicity_model,
)
from emberline.llm.sharding import assign_shards, even_layout, write_shards
from emberline.llm.simhash import drop_near_duplicates
from emberline.llm.toxicity.scoring import drop_toxic
from emberline.session import build_session
from emberline.storage.files import ManagedFolder
from emberline.storage.scratch import job_scratch, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`.

    Each text is scored in full and independently, so duplicate rows get the same result. Null and
    empty texts are kept. Other columns pass through regardless of name, and empty input returns
    empty output.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Texts are hashed in full, and null and empty texts form one cluster. Null ids sort last, and
    only one of any tied rows is kept. Other columns pass through, and empty input returns empty
    output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match the benchmark in `sf_dir`.

    Texts are searched in full, and duplicate rows get the same result. Null and empty texts are
    kept. Other columns pass through regardless of name, and empty input returns empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null is treated as a separate source. Null and empty texts use their source's sampling rate
    rounded down, and duplicate rows get the same number of copies. Texts are never truncated, other
    columns pass through, and empty input returns empty output.
    """
    return mix_sources(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within it. A second copy is offset by half a shard.

    Every row gets a unique slot, even if its id or text is null or duplicated. Existing `shard` and
    `slot` columns are replaced, others pass through, and empty input returns empty output.
    """
    return assign_shards(docs, even_layout(NUM_SHARDS), laps=MIX_CONFIG.max_copies)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_folder = None
    *filter_stages, (_, final_stage) = STAGES
    for stage_name, stage_fn in filter_stages:
        folder = ManagedFolder(spark, new_scratch_path(spark, stage_name))
        with job_scratch(spark):
            output_df = stage_fn(spark, docs, sf_dir)
            output_df.write.parquet(path := f"{folder.path}/documents")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(output_df.schema).parquet(path)
        previous_folder = folder
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline, write the shards and print the output path."""
    parser = ArgumentParser(description="From raw documents to a sharded training mix.")
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="gets a new version with one subfolder per shard"
    )
    parser.add_argument(
        "--redact", action="store_true", help="write tags for personal data"
    )
    args = parser.parse_args()
    sharded_df = run(build_session(), args.folder)
    if args.redact:
        sharded_df = sharded_df.withColumn("text", redact_personal_data("text"))
    print(write_shards(sharded_df, args.output))


if __name__ == "__main__":
    main()
