"""DNS queries: hosts to resolve, stored lookups, host features and enrichment."""

from __future__ import annotations

import socket
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.labels import is_binary
from linkscope.operators import dns as dns_ops
from linkscope.operators.graph import components
from linkscope.sources import tables
from linkscope.workspace import latest_version, mark_complete, new_version, scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_rows(tables.feed(spark, data_dir).select("_c0", "url"), "_c0")


def dns_lookup_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts DNS enrichment must resolve, with the rows needing each."""
    return dns_ops.lookup_hosts(_rows(spark, data_dir))


def merge_lookups(spark: SparkSession, store: str, answers: DataFrame) -> None:
    """Merges a batch of answers into the host table at ``store``, which is made if missing.

    Each merge writes a new version of the table, in use once complete, so a failed
    merge changes nothing and can be run again. Run one merge at a time.
    """
    merged = dns_ops.latest_states(dns_ops.lookup_states(answers))
    stored = latest_version(spark, store)
    if stored is not None:
        merged = dns_ops.merge_states(spark.read.parquet(stored), dns_ops.lookup_states(answers))
    version = new_version(store)
    merged.write.parquet(version)
    mark_complete(spark, version)


def stored_lookups(spark: SparkSession, store: str) -> DataFrame:
    """The current lookup of every host in the host table at ``store``."""
    version = latest_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no host table at {store}")
    return dns_ops.describe_states(spark.read.parquet(version))


def dns_current_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merges the stored answers into the host table at ``store`` (a new one if not given) and returns it."""
    store = store or scratch_path(spark, "hosts")
    merge_lookups(spark, store, tables.dns_answers(spark, data_dir))
    return stored_lookups(spark, store)


def host_dns_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five DNS features per looked-up host."""
    return dns_ops.host_features(dns_ops.current_lookups(tables.dns_answers(spark, data_dir)))


def dns_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five DNS features of every feed row, by its DNS host."""
    features = host_dns_features(spark, data_dir)
    return dns_ops.enrich(_rows(spark, data_dir), features).drop("url")


def dns_answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose stored successful answers differ between lookups."""
    return dns_ops.answer_changes(tables.dns_answers(spark, data_dir))


def dns_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups, hosts and answers per lookup status."""
    return dns_ops.status_summary(tables.dns_answers(spark, data_dir))


# Oracle of dns_status_summary, for tests.
DNS_STATUS_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM dns_answers)
SELECT status, CAST(count(DISTINCT lookup_id) AS BIGINT) AS n_lookups,
       CAST(count(DISTINCT regexp_replace(lower(host), '\.$', '')) AS BIGINT) AS n_hosts,
       CAST(count(address) AS BIGINT) AS n_answers
FROM r GROUP BY status
"""


def dns_pending_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts the resolver still has to look up, so a restarted job resumes."""
    hosts = dns_lookup_hosts(spark, data_dir)
    return dns_ops.pending_hosts(hosts, dns_ops.current_lookups(tables.dns_answers(spark, data_dir)))


def shared_address_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts grouped by shared hosting addresses, through chains of hosts."""
    ok = dns_ops.lookups(tables.dns_answers(spark, data_dir)).where(F.col("status") == dns_ops.OK)
    edges = (ok.select("host", F.explode("addresses").alias("address"))
             .where(F.col("address").isNotNull()).dropDuplicates())
    comp = components(edges, "host", "address")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    addresses = (edges.join(comp, "host").groupBy("component")
                 .agg(F.count_distinct("address").alias("n_addresses")))
    return (comp.join(sizes, "component").join(addresses, "component")
            .select("host", F.col("component").alias("group_id"), "group_size", "n_addresses"))


def dns_coverage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows, rows with a DNS host, rows whose host resolves."""
    rows = tables.feed_rows(spark, data_dir).where(is_binary(F.col("label")))
    enriched = dns_ops.enrich(dns_ops.with_dns_host(rows), host_dns_features(spark, data_dir))
    return enriched.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("dns_host").alias("n_with_host"),
        F.sum("has_ip_address").cast("bigint").alias("n_resolved"),
    ).withColumn("resolved_share", F.try_divide(F.col("n_resolved"), F.col("n_rows")).cast("double"))


def host_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DNS host: labelled rows, phishing share and whether it resolves."""
    rows = dns_ops.with_dns_host(tables.feed_rows(spark, data_dir).where(is_binary(F.col("label"))))
    per_host = (rows.where(F.col("dns_host").isNotNull()).groupBy("dns_host").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("label") == 1).cast("long")).alias("n_phishing")))
    resolves = host_dns_features(spark, data_dir).select(
        F.col("host").alias("dns_host"), F.col("has_ip_address").alias("resolves"))
    return (per_host.join(resolves, "dns_host", "left")
            .select("dns_host", "n_rows", "n_phishing",
                    (F.col("n_phishing") / F.col("n_rows")).alias("phishing_share"),
                    F.coalesce("resolves", F.lit(0)).alias("resolves")))


# Looks hosts up: takes a table with the column host and returns (host, status, answer_rank,
# address), one row per answer, or one row with NULL rank and address for a host without any.
Resolver = Callable[[DataFrame], DataFrame]


class HostNotFound(Exception):
    """Raised by a lookup function for a host that doesn't exist."""


def lookup_resolver(lookup: Callable[[str], Iterable[str]], partitions: int | None = None) -> Resolver:
    """A resolver from a function that gives a host's ordered A records.

    HostNotFound, and a name server's answer that there is no such name, give ``nxdomain``;
    a timeout gives ``timeout`` and any other error ``servfail``, both of which are tried again later.
    """
    def status_of(error: Exception) -> str:
        if isinstance(error, HostNotFound) or isinstance(error, socket.gaierror) and error.errno == socket.EAI_NONAME:
            return "nxdomain"
        return "timeout" if isinstance(error, TimeoutError) else "servfail"

    def resolve(batches):
        for pdf in batches:
            out = []
            for h in pdf["host"]:
                try:
                    answers = list(lookup(h))
                    status = dns_ops.OK if answers else "noanswer"
                except Exception as error:
                    answers, status = [], status_of(error)
                out.extend([(h, status, i, a) for i, a in enumerate(answers)] or [(h, status, None, None)])
            yield pd.DataFrame(out, columns=["host", "status", "answer_rank", "address"]).astype({"answer_rank": "Int32"})

    def run(hosts: DataFrame) -> DataFrame:
        spread = hosts.select("host").distinct()
        spread = spread.repartition(partitions, "host") if partitions else spread
        return spread.mapInPandas(resolve, "host string, status string, answer_rank int, address string")

    return run


def replay_resolver(answers: DataFrame) -> Resolver:
    """A resolver that repeats each host's latest successful stored lookup; hosts without one give ``nxdomain``."""
    def run(hosts: DataFrame) -> DataFrame:
        stored = stored_answer_resolver(answers.where(F.col("status") == dns_ops.OK), trim=False)
        return hosts.select("host").distinct().join(stored, "host", "left").withColumn("status", F.coalesce("status", F.lit("nxdomain")))

    return run


def refresh_lookups(spark: SparkSession, hosts: DataFrame, store: str, resolver: Resolver) -> DataFrame:
    """Looks up the pending ones of ``hosts`` (dns_host, n_rows) and appends every answer to ``store``.

    Returns the rows added. Answers are written down before they are appended, so no task that
    runs again looks a host up twice. A run after a stop takes up the hosts that are still pending.
    """
    stored = spark.read.schema(tables.DNS_ANSWERS_SCHEMA).parquet(store)
    pending = dns_ops.pending_hosts(hosts, dns_ops.current_lookups(stored)).select(F.col("dns_host").alias("host"))
    found, staged = scratch_path(spark, "answers"), scratch_path(spark, "lookups")
    resolver(pending).write.parquet(found)
    answers = spark.read.parquet(found)
    last = stored.agg(F.max("lookup_id").alias("id"), F.max("resolved_at").alias("at")).first()
    after = F.lit(last["at"]).cast("timestamp") + F.expr("interval 1 second")
    ids = answers.select("host").distinct().withColumn("lookup_id", F.monotonically_increasing_id() + (last["id"] or 0) + 1)
    (answers.join(ids, "host").withColumn("resolved_at", F.greatest(F.current_timestamp(), after)).withColumn("ttl", F.lit(None).cast("int"))
     .select("lookup_id", "host", "resolved_at", "status", "answer_rank", "address", "ttl").write.parquet(staged))
    new = spark.read.schema(tables.DNS_ANSWERS_SCHEMA).parquet(staged)
    new.write.mode("append").parquet(store)
    return new


def dns_refresh_job(spark: SparkSession, data_dir: str, resolver: Resolver | None = None) -> DataFrame:
    """Looks up every pending host and stores the answers with a copy of the stored lookups; one row per host.

    Without a ``resolver``, each host's latest successful lookup is repeated.
    """
    answers, store = tables.dns_answers(spark, data_dir), scratch_path(spark, "dns_answers")
    answers.write.parquet(store)
    new = refresh_lookups(spark, dns_lookup_hosts(spark, data_dir), store, resolver or replay_resolver(answers))
    ranked = F.when(F.col("answer_rank").isNotNull() & F.col("address").isNotNull(), F.struct("answer_rank", "address"))
    return (new.groupBy(F.col("host").alias("dns_host"), "lookup_id", "resolved_at", "status")
            .agg(F.array_sort(F.collect_set(ranked)).alias("found"))
            .select("dns_host", "lookup_id", "resolved_at", "status", F.col("found.address").alias("addresses")))


def stored_answer_resolver(answers: DataFrame, trim: bool = True) -> DataFrame:
    """Answers of each host's current stored lookup, in rank order."""
    current = dns_ops.current_lookups(answers).select("host", "lookup_id")
    rows = answers.dropDuplicates().select(
        dns_ops.host_key(F.col("host")).alias("host"), "lookup_id", "status", "answer_rank",
        (F.trim("address") if trim else F.col("address")).alias("address"))
    return rows.join(current, ["host", "lookup_id"]).select("host", "status", "answer_rank", "address")


def dns_resolve_job(spark: SparkSession, data_dir: str, resolver: Resolver | None = None) -> DataFrame:
    """Looks up every distinct host of the feed once and stores its ranked A records.

    Without a ``resolver``, each host's latest successful stored lookup is repeated.
    """
    hosts = dns_lookup_hosts(spark, data_dir).select(F.col("dns_host").alias("host"))
    out = scratch_path(spark, "resolved_hosts")
    (resolver or replay_resolver(tables.dns_answers(spark, data_dir)))(hosts).select("host", "status", "answer_rank", "address").write.parquet(out)
    return spark.read.parquet(out)
