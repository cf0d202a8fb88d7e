"""Streaming jobs for the flow log."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloud_estate.functions.addresses import is_ipv4_address
from cloud_estate.functions.ports import MAX_PORT
from cloud_estate.functions.times import utc_date
from cloud_estate.operators.flows import FlowClassifier
from cloud_estate.operators.subnets import get_usable_subnets
from cloud_estate.operators.traffic import TRAFFIC_KEY
from cloud_estate.sources import schemas
from cloud_estate.sources.scratch import scratch_owned_by
from cloud_estate.sources.store import Commit, Table
from cloud_estate.sources.tables import read_file_modification_times, read_tables
from cloud_estate.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_min_timestamp,
    start_merge_stream,
    start_upsert_stream,
)

VERDICT_COUNTS = Table(
    "verdict_counts",
    "window_start TIMESTAMP, rule_set STRING, verdict STRING, flow_count BIGINT",
    key=["window_start", "rule_set", "verdict"],
    updatable=True,
)
PORT_SCANS = Table(
    "port_scans",
    """window_start TIMESTAMP, network_id BIGINT, remote_ip STRING, port_count BIGINT,
    flow_count BIGINT""",
    key=["window_start", "network_id", "remote_ip"],
    updatable=True,
)
LANDED_FLOWS = Table(
    "flows",
    f"{schemas.FLOWS}, flow_date DATE",
    key=["flow_id"],
    partition_by=["flow_date"],
)
REJECTED_FLOWS = Table(
    "quarantine", f"{schemas.FLOWS}, flow_date DATE, reason STRING", key=["flow_id"]
)


def start_flow_verdicts(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    window: str = "1 hour",
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Classify flows as they arrive and count them per window, rule set and verdict.

    Counts are written while their window is still open. A window closes once the initial backlog
    has been read and event time reaches `delay` past its end. Later rows for that window are
    dropped, which `runner.monitor_stream` records. Networks and rules are reloaded whenever their
    files change.
    """
    flows = _deduplicate_per_window(
        pace.read_with_watermark(spark, input_dir, "flows", delay),
        F.window("ts", window),
        ["network_id", "local_ip", "src_port", *TRAFFIC_KEY],
    )
    flows = flows.withColumn("window_start", F.col("window.start")).drop("window")
    subnet_cache = _SubnetCache(spark, input_dir)

    def update_counts(batch: DataFrame, commit: Commit) -> None:
        counts = (
            subnet_cache.get()
            .classify(batch)
            .groupBy("window_start", "rule_set", "verdict")
            .agg(F.count("*").alias("added"))
        )
        existing = commit.store.read(VERDICT_COUNTS)
        if commit.store.holds(VERDICT_COUNTS):
            existing = existing.where(
                F.col("window_start") >= get_min_timestamp(batch, "window_start")
            )
        key = F.struct(*VERDICT_COUNTS.key).alias("key")
        totals = counts.select("*", key).join(
            existing.select(key, "flow_count"), "key", "left"
        )
        flow_count = F.expr("added + coalesce(flow_count, 0)")
        commit.merge(VERDICT_COUNTS, totals.withColumn("flow_count", flow_count))

    return start_merge_stream(flows, state_dir, update_counts, pace, stateful=True)


def start_port_scans(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_ports: int = 20,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Alert when a remote IP probes at least `min_ports` ports of a network within ten minutes.

    An alert is written as soon as the threshold is reached and updated as more flows arrive. A late
    flow is dropped once event time reaches `delay` past the end of its five-minute window.
    The state per window and address is a set of ports, so its size is bounded by the port range.
    """
    is_probe = (
        "direction = 'Inbound' AND network_id IS NOT NULL AND remote_ip IS NOT NULL"
        " AND dst_port IS NOT NULL"
    )
    inbound = pace.read_with_watermark(spark, input_dir, "flows", delay, is_probe)
    probes = _deduplicate_per_window(
        inbound, F.window("ts", "5 minutes"), ["network_id", "remote_ip", "dst_port"]
    )
    alerts = (
        probes.groupBy(
            F.window("window", "10 minutes", "5 minutes"), "network_id", "remote_ip"
        )
        .agg(
            F.size(F.collect_set("dst_port")).cast("long").alias("port_count"),
            F.count("*").alias("flow_count"),
        )
        .where(F.col("port_count") >= min_ports)
        .withColumn("window_start", F.col("window.start"))
    )
    return start_upsert_stream(alerts, state_dir, PORT_SCANS, pace)


def start_flow_landing(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest each flow exactly once into a date-partitioned table, or quarantine it with a reason.

    Duplicates can arrive arbitrarily late, so flow IDs are not kept in streaming state. Instead,
    each micro-batch is deduplicated against the stored flows in its date range.
    """
    flows = pace.read(spark, input_dir, "flows").withColumns(
        {"flow_date": utc_date(F.col("ts")), "reason": _rejection_reason()}
    )

    def ingest_batch(batch: DataFrame, commit: Commit) -> None:
        min_date, max_date = batch.agg(F.min("flow_date"), F.max("flow_date")).first()
        in_date_range = F.col("flow_date").between(min_date, max_date)
        commit.insert_new(
            LANDED_FLOWS, batch.where("reason IS NULL"), among=in_date_range
        )
        commit.insert_new(
            REJECTED_FLOWS, batch.where("reason IS NOT NULL"), among=in_date_range
        )

    return start_merge_stream(flows, state_dir, ingest_batch, pace)


class _SubnetCache:
    """Cache a `FlowClassifier` for the input subnets until the network or rule files change."""

    _TABLES = "networks", "traffic_rules"

    def __init__(self, spark: SparkSession, input_dir: str):
        self._source = spark, input_dir
        self._version = None
        self._subnets = None
        self._scratch = ExitStack()

    def get(self) -> FlowClassifier:
        files = DataFrame.union(
            *(
                read_file_modification_times(*self._source, name)
                for name in self._TABLES
            )
        )
        fingerprint = files.agg(F.bit_xor(F.xxhash64("path", "written"))).first()
        if fingerprint != self._version:
            self._scratch.close()
            networks, rules = read_tables(*self._source, *self._TABLES)
            with scratch_owned_by(self._scratch):
                self._subnets = FlowClassifier(get_usable_subnets(networks), rules)
            self._version = fingerprint
        return self._subnets


def _deduplicate_per_window(
    flows: DataFrame, window: Column, columns: list[str]
) -> DataFrame:
    """Deduplicate flows per window, dropping `ts` so a row is late only if its window is closed."""
    return flows.select(window, "flow_id", *columns).dropDuplicates(
        ["window", "flow_id"]
    )


def _rejection_reason() -> Column:
    direction = F.col("direction")
    ports_in_range = F.col("src_port").between(0, MAX_PORT) & F.col("dst_port").between(
        0, MAX_PORT
    )
    return (
        F.when(F.col("network_id").isNull(), "no_network")
        .when(~is_ipv4_address(F.col("local_ip")), "bad_address")
        .when(
            direction.isNull() | ~direction.isin("Inbound", "Outbound"), "bad_direction"
        )
        .when(~ports_in_range, "bad_port")
    )
