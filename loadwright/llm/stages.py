"""Run the stages of a corpus pipeline, each reading the previous stage's Parquet output."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import SettingsError
from loadwright.folders import Folder, ManagedFolder
from loadwright.llm.execution import keep, write_compressed
from loadwright.scratch import Scratch, releasing

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """Metadata for a completed stage: its name, input path, output path and row count."""

    stage: str
    source: str
    path: str
    row_count: int


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Run all stages and return the final output, deleting intermediate data as soon as it is no longer needed."""
    spark, current_scratch = docs.sparkSession, None
    for name, stage in stages:
        previous_scratch = current_scratch
        current_scratch = Scratch(spark, name)
        with releasing():
            docs = keep(current_scratch, stage(spark, docs, tables_dir)).rows
        if previous_scratch:
            previous_scratch.remove()
    return docs


def resume_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    tables_dir: str,
    output_dir: str,
) -> list[StageCheckpoint]:
    """Write each stage's output and a ``<stage>.json`` checkpoint to ``output_dir``, skipping checkpointed stages.

    A failed or interrupted run loses only its current stage. A checkpoint created from a different ``tables_dir``
    or a different upstream output is rejected. Changes to the contents of the tables are not detected.
    """
    spark, checkpoints = docs.sparkSession, []
    output_folder = Folder(spark, output_dir)
    source = Folder(spark, tables_dir).path
    for name, stage in stages:
        if not output_folder.has(checkpoint_file := f"{name}.json"):
            with ManagedFolder(output_folder, name) as stage_folder, releasing():
                row_count = write_compressed(
                    stage(spark, docs, tables_dir), stage_folder.path
                ).row_count
                checkpoint = StageCheckpoint(
                    name, source, stage_folder.hand_over(), row_count
                )
                output_folder.write(
                    checkpoint_file, json.dumps(checkpoint._asdict()).encode()
                )
        checkpoints.append(
            checkpoint := StageCheckpoint(
                **json.loads(output_folder.read(checkpoint_file))
            )
        )
        if checkpoint.source != source:
            raise SettingsError(
                f"the stage {name} in {output_dir} was run on {checkpoint.source}, not on {source}"
            )
        docs = spark.read.parquet(checkpoint.path)
        source = checkpoint.path
    return checkpoints
