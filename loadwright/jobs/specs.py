"""Static analysis reports on every job spec submitted to the control topic. No specs are executed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from loadwright.jobs.workspace import open_workspace, read_table
from loadwright.operators import spec_analysis, spec_tables
from loadwright.operators.control_records import RECORD_ID_COLUMNS
from loadwright.operators.graphs import find_shortest_paths
from loadwright.operators.lineage import build_lineage_edges, extract_table_reads
from loadwright.scratch import Scratch


def _load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec_tables.read_specs(read_table(spark, data_dir, "control_records"))


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec_tables.active_steps(_load_specs(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connection_profiles")


def headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted job's process ID, name and step count, where its spec can be parsed."""
    return _load_specs(spark, data_dir).selectExpr(
        *RECORD_ID_COLUMNS,
        "members IS NOT NULL AS readable",
        "process_id",
        "job_name",
        "step_count"
    )


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active step with its connection profiles, source query and target table."""
    return _steps(spark, data_dir).select(
        *RECORD_ID_COLUMNS,
        "step",
        "source_profile",
        "target_profile",
        "source_sql",
        "target_table"
    )


def fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field mappings, from source expression to target column, for all active steps."""
    return spec_tables.with_fields(_steps(spark, data_dir)).select(
        *RECORD_ID_COLUMNS, "step", inline("fields")
    )


def parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter names and raw values for all active steps."""
    parameter_columns = inline(spec_tables.step_parameters()).alias(
        "parameter_name", "parameter_value"
    )
    return _steps(spark, data_dir).select(*RECORD_ID_COLUMNS, "step", parameter_columns)


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre- and post-load statements each job would run, with their execution order."""
    return spec_tables.statements(_load_specs(spark, data_dir)).drop("target_profile")


def faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every spec, then save and return all validation errors.

    A run stops at its first error, after earlier steps have already taken effect. This reports all errors
    up front.
    """
    errors_df = spec_analysis.faults(
        _load_specs(spark, data_dir), _profiles(spark, data_dir)
    )
    return open_workspace(spark, data_dir).lake.save("spec_faults", errors_df)


def output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projection, declared schema and key columns from each active step's field mapping.

    Renaming a single field changes whether unmapped columns are loaded, which is easy to overlook in a spec.
    """
    return spec_analysis.output_columns(_steps(spark, data_dir))


def delete_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed delete conditions for each step that writes in replace mode.

    Review these before running a spec against a table.
    """
    return spec_analysis.delete_conditions(
        _steps(spark, data_dir), _profiles(spark, data_dir)
    )


def routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target database family, write mode and qualified table name for each active step.

    These are derived from the connection profile, so they don't appear in the spec.
    """
    routed_df = spec_analysis.with_routing(
        _steps(spark, data_dir), _profiles(spark, data_dir)
    )
    return routed_df.select(
        *RECORD_ID_COLUMNS,
        "step",
        "target_profile",
        "family",
        "write_mode",
        "full_table"
    )


def unreachable_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps and statements that would be silently skipped because of a gap in their numbering."""
    return spec_analysis.unreachable_members(_load_specs(spark, data_dir))


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table lineage edges with their step counts, job counts and last-seen timestamps.

    Use this to identify the jobs that a table change would break.
    """
    return build_lineage_edges(_steps(spark, data_dir))


def downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every downstream table that a bad load could transitively affect, with the minimum hop count."""
    paths_df = find_shortest_paths(
        extract_table_reads(_steps(spark, data_dir)),
        "source_table",
        "target_table",
        Scratch(spark),
    )
    return paths_df.toDF("upstream_table", "downstream_table", "hops")
