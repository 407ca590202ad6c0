"""Ingestion of CSV exports into tables. ``folders`` maps each split to its input folder."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitmill.fields import JSON_FIELDS, SCALAR_COLUMNS
from visitmill.operators.extract import with_fields
from visitmill.operators.flatten import (
    fields_by_split,
    flatten_typed,
    profile_leaves,
    undocumented_leaves,
)
from visitmill.sources.exports import ORIGIN, read_report_files, read_session_files
from visitmill.sources.storage import claim_output_folder, write_tables


def load_session_files(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Load session exports into flattened, typed ``sessions_<split>`` tables, and rejected lines into a separate table.

    The tables have a column for every JSON leaf field found in the files. Returns the union of all splits, without
    undocumented fields. A rerun overwrites the tables.
    """
    records = read_session_files(spark, folders)
    sessions_by_split = {
        split: records.accepted.filter(col("split") == split) for split in folders
    }
    leaf_fields = fields_by_split(profile_leaves(records.accepted))
    flattened = {
        f"sessions_{split}": flatten_typed(
            with_fields(sessions, "day"), undocumented_leaves(leaf_fields[split])
        )
        for split, sessions in sessions_by_split.items()
    }
    folder = claim_output_folder(spark, out_dir, "load_session_files")
    written_tables = write_tables(
        spark, {**flattened, "rejected_session_lines": records.rejected}, folder
    )
    return reduce(
        DataFrame.union,
        (
            written_tables[name].selectExpr(
                *ORIGIN, *SCALAR_COLUMNS, "day", *JSON_FIELDS
            )
            for name in flattened
        ),
    )


def load_report_files(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str | None = None
) -> DataFrame:
    """Load external reports into ``report_<split>`` tables, and rejected lines into a separate table.

    Returns the union of all splits. A rerun overwrites the tables.
    """
    records = read_report_files(spark, folders)
    reports = {
        f"report_{split}": records.accepted.filter(col("split") == split)
        for split in folders
    }
    folder = claim_output_folder(spark, out_dir, "load_report_files")
    written_tables = write_tables(
        spark, {**reports, "rejected_report_lines": records.rejected}, folder
    )
    return reduce(DataFrame.union, (written_tables[name] for name in reports)).drop(
        "file_path"
    )
