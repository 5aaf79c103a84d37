"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. The quality rules drop null and empty
texts, deduplication drops duplicate rows, and empty input produces empty output. Columns other than
`doc_id`, `text` and `source` pass through unchanged until the last stage, regardless of their names.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from leafleague import cli
from leafleague.llm.decontamination import drop_contaminated
from leafleague.llm.mixing import mix_corpus
from leafleague.llm.quality_rules import keep_passing
from leafleague.llm.simhash import drop_near_duplicates
from leafleague.llm.tables import load_table, read_corpus
from leafleague.llm.token_files import read_document_index, write_token_files
from leafleague.sources.files import Folder
from leafleague.sources.scratch import scratch_path
from leafleague.sources.store import DRAFTS
from leafleague.sources.tables import SourceLike

INPUT_CHECKSUMS_FILE = "_input_checksums"


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Keep the documents that pass the default quality rules."""
    return keep_passing(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_targets(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Downsample or upsample each source to approximately its target size."""
    return mix_corpus(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike, output: str | None = None
) -> DataFrame:
    """Write the token files and return the document index read back from them."""
    return read_document_index(spark, write_token_files(docs, output))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_to_targets),
    ("token_ids", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: SourceLike, *, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing the result of each one.

    Results are written to `<output>/<stage>/rows` and token files to `<output>/token_ids/files`.
    A stage is published only once it completes, and a rerun resumes after the last completed
    stage. Raises `ValueError` if `output` was created from different documents or benchmark items.
    """
    folder = Folder(spark, output or scratch_path(spark, "corpus"))
    if output:
        _verify_input_checksums(spark, sf_dir, folder)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if not folder.exists(name):
            tmp_dir = f"{DRAFTS}/{name}-{uuid.uuid4().hex}"
            extra_args = (
                [f"{folder.path}/{tmp_dir}/files"]
                if stage_fn is write_token_ids
                else []
            )
            stage_fn(spark, docs, sf_dir, *extra_args).write.parquet(
                f"{folder.path}/{tmp_dir}/rows"
            )
            folder.move(tmp_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}/rows")
    return docs


def _verify_input_checksums(
    spark: SparkSession, sf_dir: SourceLike, folder: Folder
) -> None:
    checksum = F.sum(xxhash64("*").cast("decimal(20,0)"))
    manifest = "".join(
        f"{table} {read_corpus(spark, sf_dir, table).agg(checksum).first()[0]}\n"
        for table in ("documents", "benchmark")
    )
    if not folder.exists(INPUT_CHECKSUMS_FILE):
        folder.add_text(INPUT_CHECKSUMS_FILE, manifest)
    elif folder.read_text(INPUT_CHECKSUMS_FILE) != manifest:
        raise ValueError(
            f"{folder.path} was made from other input. Use a new output folder."
        )


if __name__ == "__main__":
    sys.exit(cli.main(jobs={"run": run}))
