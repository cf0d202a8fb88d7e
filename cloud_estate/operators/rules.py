"""Normalize traffic rules into port intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.functions.ports import parse_port_range

SELECTORS = ("protocol", "src_prefix", "dst_prefix")
PORT_BOUNDS = ("src_first", "src_last", "dst_first", "dst_last")

# Columns that define a rule's behavior, regardless of its name and priority.
RULE_CONTENT_COLUMNS = ("direction", "access", *SELECTORS, *PORT_BOUNDS)


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and distinct destination `port_spec`, with inclusive port bounds.

    Invalid or missing ports give null bounds and an error: bad_source, no_ports or bad_destination.
    """
    port_specs = F.array_union(
        F.array("dst_port_range"), F.coalesce("dst_port_ranges", F.array())
    )
    error = (
        F.when(F.col("src").isNull(), "bad_source")
        .when(F.col("port_spec").isNull(), "no_ports")
        .when(F.col("dst").isNull(), "bad_destination")
    )
    is_valid = F.col("error").isNull()
    bounds = {
        name: F.when(is_valid, F.col(name.replace("_", "."))) for name in PORT_BOUNDS
    }
    return (
        rules.withColumn("src", parse_port_range(F.col("src_port_range")))
        .withColumn(
            "port_spec",
            F.explode_outer(F.array_except(port_specs, F.array(F.lit(None)))),
        )
        .withColumn("dst", optimization_barrier(parse_port_range(F.col("port_spec"))))
        .withColumn("error", error)
        .withColumns(bounds)
        .drop("src", "dst", "src_port_range", "dst_port_range", "dst_port_ranges")
    )


def get_valid_intervals(rules: DataFrame) -> DataFrame:
    """Return the rows of `normalize_rules` that have no error."""
    return normalize_rules(rules).where("error IS NULL").drop("error")
