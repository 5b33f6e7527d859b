"""Run presets: whole batch runs that read the tables, score, fuse and write outputs."""

from __future__ import annotations

import datetime as dt
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.audit import audit_top_lines, score_drift, updated_baseline
from orderlens.operators.category import match_categories
from orderlens.operators.common import broadcast_if_small
from orderlens.operators.clean import clean_lines
from orderlens.operators.fusion import ANOMALOUS, NORMAL, category_summary, fuse
from orderlens.operators.graph import GRAPH_DIMS, graph_boosts
from orderlens.operators.density import qty_density_flags
from orderlens.operators.features import product_features, zero_filled
from orderlens.operators.rules import (QTY_INPUTS, QTY_RULES, merge_rules, with_period_jump_columns, with_split_window_columns,
                                       with_supplier_gap_columns)
from orderlens.operators.detectors import with_fallback_keep
from orderlens.operators.whitelist import apply_whitelist, resolve_whitelist
from orderlens.plans.detection import alarms, build_features, rule_and_density_scores, score_dimensions
from orderlens.session import materialize, new_table_path, prepare
from orderlens.sources.tables import table_path
from orderlens.sources import read_category_requests, read_order_lines, read_score_baseline, read_whitelist

# Columns of the labelled output, in order.
OUTPUT_COLUMNS = ("load_seq", "order_id", "order_no", "ord_item_id", "submit_time", "smtr_name",
                  "thd_dept_short_name", "sec_dept_short_name", "sup_short_name", "consigner_name", "rec_address",
                  "sku_code", "stnd_sku_code", "sku_name", "proj_name", "four_cat_name", "tax_price", "pur_qty", "sub_ttl")
LABEL_COLUMNS = ("anomaly_type", "risk_level", "price_type", "qty_type", "split_type", "concen_type",
                 "confidence_interval", "deviation", "whitelist_reason")


def labelled_columns(df: DataFrame, graph: bool) -> list[str]:
    boosts = [f"graph_{d}_boost" for d in GRAPH_DIMS] if graph else []
    return [c for c in OUTPUT_COLUMNS + tuple(boosts) + LABEL_COLUMNS if c in df.columns]


def with_graph_boosts(scored: DataFrame, entries: DataFrame | None, s: Settings = DEFAULT,
                      graph: str | None = None) -> DataFrame:
    """Graph boost per fused dimension (price, qty, concen) from the recent trade graph; with
    ``graph`` one graph per value of that column (all ranked in the same iterations)."""
    ids = entries.filter(F.col("entity_id").isNotNull()).select("entity_id").distinct() if entries is not None \
        else None
    return graph_boosts(scored, ids, s, graph)


def _load(spark: SparkSession, data_dir: str):
    prepare(spark)
    raw = read_order_lines(spark, data_dir)
    entries = read_whitelist(spark, data_dir)
    return raw, entries


def scored_lines(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, trend: bool = True) -> DataFrame:
    raw, entries = _load(spark, data_dir)
    features = materialize(build_features(clean_lines(raw, s), s), "features")
    scored = score_dimensions(features, s, trend)
    return apply_whitelist(scored, resolve_whitelist(entries), s)


def full_detection_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       s: Settings = DEFAULT) -> DataFrame:
    """Read, clean, features, whitelist, all rules and detectors, fusion; writes the labelled
    lines and the category summary (no graph step). Returns the labelled lines."""
    out_dir = out_dir or new_table_path(spark, "full_run")
    fused = materialize(fuse(scored_lines(spark, data_dir, s), s), "fused")
    fused.select(*labelled_columns(fused, False)).write.parquet(os.path.join(out_dir, "lines"))
    category_summary(fused).write.parquet(os.path.join(out_dir, "category_summary"))
    return spark.read.parquet(os.path.join(out_dir, "lines"))


def reload_result_table(lines: DataFrame, table: str) -> DataFrame:
    """Replace all rows of the existing ``table`` with ``lines`` and return it as read back.

    Columns are matched by name, whatever their order, and take the table's types; a value that does not fit
    ends the job. Columns that only the table has become null, those that only ``lines`` has are left out.
    The table itself stays, with its column order and properties. ``lines`` must be stored elsewhere: if the
    job stops while it writes, the table may be empty or hold the old rows, and a second reload mends it."""
    spark = lines.sparkSession
    fields = spark.table(table).schema
    values = [F.col(f.name).cast(f.dataType) if f.name in lines.columns else F.lit(None).cast(f.dataType) for f in fields]
    lines.select(*[c.alias(f.name) for c, f in zip(values, fields, strict=True)]).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_full_run(spark: SparkSession, data_dir: str, table: str, s: Settings = DEFAULT) -> DataFrame:
    """A full run whose labelled lines replace the content of the existing result ``table``."""
    return reload_result_table(full_detection_run(spark, data_dir, s=s), table)


def complete_flow_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      s: Settings = DEFAULT, baseline_dir: str | None = None) -> DataFrame:
    """Full flow with graph boosts, fusion, score-drift check against the stored baseline and the
    audit list. Writes the labelled lines, drift, audit list and the updated baseline; the next run
    reads that one if ``baseline_dir`` names this run's ``out_dir``. Returns the labelled lines."""
    out_dir = out_dir or new_table_path(spark, "complete_run")
    raw, entries = _load(spark, data_dir)
    scored = materialize(scored_lines(spark, data_dir, s), "scored")
    boosted = with_graph_boosts(scored, entries, s)
    fused = materialize(fuse(boosted, s), "fused")
    fused.select(*labelled_columns(fused, True)).write.parquet(os.path.join(out_dir, "lines"))
    drift = materialize(score_drift(fused, read_score_baseline(spark, baseline_dir or data_dir), s), "drift")
    drift.write.parquet(os.path.join(out_dir, "drift"))
    updated_baseline(drift).write.parquet(table_path(out_dir, "score_baseline"))
    audit_top_lines(fused, s).write.parquet(os.path.join(out_dir, "audit"))
    return spark.read.parquet(os.path.join(out_dir, "lines"))


def _quantity_scores(spark: SparkSession, data_dir: str, s: Settings) -> DataFrame:
    """Cleaned lines with ``qty_score`` and ``hit_sources`` (Q1, Q3, KDE) of the quantity rules and the
    quantity density detector alone. Whitelisted lines count in all statistics, but score 0."""
    raw, entries = _load(spark, data_dir)
    lines = clean_lines(raw, s, OUTPUT_COLUMNS + QUANTITY_COLUMNS)
    feats = materialize(zero_filled(product_features(lines, s, sparsity=False, columns=QTY_INPUTS)), "features")
    rules = merge_rules(feats, QTY_RULES, s).where(F.size("qty_reasons") > 0).select(
        "load_seq", F.col("qty_rule_score").alias("qty_score"), "qty_reasons")
    kde = qty_density_flags(feats, s).filter(F.col("score") >= 100).select("load_seq", F.lit(True).alias("kde"))
    hits = broadcast_if_small(materialize(rules.join(kde, "load_seq", "full"), "quantity-hits"))
    df = apply_whitelist(lines.join(hits, "load_seq", "left").fillna(0.0, ["qty_score"]), resolve_whitelist(entries), s)
    listed, dense = F.col("is_whitelisted") == 1, F.coalesce("kde", F.lit(False))
    reasons = F.coalesce("qty_reasons", F.array().cast("array<string>"))
    sources = F.when(dense, F.array_append(reasons, F.lit("KDE"))).otherwise(reasons)
    return df.withColumn("qty_score", F.when(listed, 0.0).when(dense, 100.0).otherwise(F.col("qty_score"))).withColumn(
        "hit_sources", F.when(listed, F.array().cast("array<string>")).otherwise(sources))


def quantity_only_run(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Quantity rules and the quantity density detector only; whitelisted lines score 0;
    ``qty_label`` marks lines scoring at least 90, ``hit_sources`` says which source fired."""
    df = _quantity_scores(spark, data_dir, s).withColumn("qty_label", (F.col("qty_score") >= s.verdict_threshold).cast("int"))
    return df.select(*[c for c in OUTPUT_COLUMNS if c in df.columns], "qty_score", "qty_label", "hit_sources",
                     "whitelist_reason")


# Columns of the quantity-only run's output, in order.
QUANTITY_COLUMNS = ("load_seq", "order_id", "order_no", "ord_item_id", "submit_time", "smtr_name", "thd_dept_short_name",
                    "sup_short_name", "sku_name", "four_cat_name", "material_type_name", "consigner_name", "proj_name",
                    "tax_price", "pur_qty", "sub_ttl", "qty_score", "qty_sources", "qty_label", "whitelist_reason")


def quantity_labelled_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    """The quantity-only run as a written table: every cleaned line, normal ones too, with its score, the
    sources that flagged it (as ``Q1+KDE``), its label and its exemption. Returns the table as read back."""
    out_dir = out_dir or new_table_path(spark, "quantity_run")
    df = _quantity_scores(spark, data_dir, s).withColumn("qty_sources", F.array_join("hit_sources", "+")).withColumn(
        "qty_label", F.when(F.col("qty_score") >= s.verdict_threshold, ANOMALOUS).otherwise(NORMAL))
    df.select(*QUANTITY_COLUMNS).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def quantity_hit_counts(labelled: DataFrame) -> DataFrame:
    """Lines per combination of the sources that flagged them (rules Q1 and Q3, density), and their
    share of all lines. Whitelisted lines have no source."""
    flags = [F.array_contains("hit_sources", source).cast("int").alias(name)
             for source, name in (("Q1", "q1"), ("Q3", "q3"), ("KDE", "density"))]
    counts = labelled.select(*flags).groupBy("q1", "q3", "density").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy()))


def _slice_rules(features: DataFrame, s: Settings) -> DataFrame:
    """Re-derive the group-context rule columns on a slice, so rules see only its lines."""
    drop = ["p1_hit", "s2_hit", "s6_short_hit", "s6_long_hit", "t1_hit", "t2_hit", "fallback_keep"]
    df = features.drop(*drop)
    df = with_fallback_keep(with_supplier_gap_columns(df, s), s)
    df = with_split_window_columns(df, s)
    return with_period_jump_columns(df, s)


# Lines of a category run are copied once per request that covers their category. Group keys are
# prefixed with the request so every window, density and series of one request sees only its own
# lines. Line ids are renumbered per request, in the same order, so joins by line stay one-to-one.
SLICED_KEYS = ("sku_name", "smtr_name", "sku_id")
SLICE_MARK = "\u0001"


@dataclass(frozen=True)
class Slices:
    """Cleaned lines and their features, copied per request; ``restore`` gives the ids and names back."""

    clean: DataFrame
    features: DataFrame
    least: int
    width: int

    def restore(self, lines: DataFrame) -> DataFrame:
        out = lines.withColumn("load_seq", F.pmod("load_seq", F.lit(self.width)) + self.least)
        for c in SLICED_KEYS:
            out = out.withColumn(c, F.substring_index(F.col(c), SLICE_MARK, -1))
        return out


def _sliced_features(spark: SparkSession, data_dir: str, raw: DataFrame, s: Settings,
                     request_seqs: list[int] | None = None) -> Slices:
    """Features on all lines once, then the lines of every request's categories with its rule columns."""
    clean = materialize(clean_lines(raw, s), "clean")
    features = materialize(build_features(clean, s), "features")
    requests = read_category_requests(spark, data_dir)
    if request_seqs is not None:
        requests = requests.filter(F.col("request_seq").isin(request_seqs))
    matches = match_categories(requests, clean).select("request_seq", "four_cat_name").distinct()
    matches = materialize(matches.withColumn("_slice", F.dense_rank().over(Window.orderBy("request_seq"))), "category_matches")
    least, greatest = clean.agg(F.min("load_seq"), F.max("load_seq")).first()
    least, width = least or 0, (greatest or 0) - (least or 0) + 1
    lines = features.join(broadcast_if_small(matches), "four_cat_name").withColumn(
        "load_seq", F.col("_slice").cast("long") * width + (F.col("load_seq") - least)).drop("_slice")
    mark = F.concat(F.col("request_seq").cast("string"), F.lit(SLICE_MARK))
    for c in SLICED_KEYS:
        lines = lines.withColumn(c, F.concat(mark, F.col(c)))
    return Slices(clean, _slice_rules(lines, s), least, width)


def category_detection_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           s: Settings = DEFAULT, request_seqs: list[int] | None = None) -> DataFrame:
    """Features on all lines once; then, for every requested category at the same time, rules,
    detectors, graph boosts and fusion on that category's lines only. Writes one output folder
    per request (``request_seq=<n>``) and returns every request's labelled lines with
    ``request_seq``. Requests matching no category produce no lines."""
    out_dir = out_dir or new_table_path(spark, "category_run")
    raw, entries = _load(spark, data_dir)
    slices = _sliced_features(spark, data_dir, raw, s, request_seqs)
    scored = materialize(score_dimensions(slices.features, s), "category_scored")
    scored = apply_whitelist(slices.restore(scored), resolve_whitelist(entries), s)
    fused = fuse(with_graph_boosts(materialize(scored, "category_whitelisted"), entries, s, graph="request_seq"), s)
    cols = labelled_columns(fused, True)
    fused.select("request_seq", *cols).write.partitionBy("request_seq").parquet(
        os.path.join(out_dir, "lines"))
    return spark.read.parquet(os.path.join(out_dir, "lines"))


def category_line_alarms(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Every request's lines with the scores, alarm and verdict that rules and densities alone give,
    in fixed columns, so that runs can be compared line by line. Whitelisted lines keep their scores."""
    raw, entries = _load(spark, data_dir)
    slices = _sliced_features(spark, data_dir, raw, s)
    return _line_verdicts(slices.restore(rule_and_density_scores(slices.features, s)), resolve_whitelist(entries), s)


def _line_verdicts(scored: DataFrame, whitelist: DataFrame, s: Settings) -> DataFrame:
    """The fixed columns of ``category_line_alarms`` for scored lines that carry their ``request_seq``."""
    lines = apply_whitelist(alarms(scored, s), whitelist, s)
    verdict = F.when((F.col("is_whitelisted") == 0) & (F.col("alarm") == 1), ANOMALOUS).otherwise(NORMAL)
    return lines.select("request_seq", "load_seq", "four_cat_name", F.col("is_whitelisted").alias("whitelisted"),
                        "price_score", "qty_score", "split_score", "violated", "alarm", verdict.alias("verdict"))


def line_alarms(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """All cleaned lines of ``raw`` with ``alarm``, judged together."""
    clean = materialize(clean_lines(raw, s), "clean")
    return alarms(rule_and_density_scores(materialize(build_features(clean, s), "features"), s), s)


def alarm_changes(raw: DataFrame, previous_run: dt.datetime, s: Settings = DEFAULT) -> DataFrame:
    """Lines whose alarm differs between a run over what had arrived by ``previous_run`` and one over
    all lines: ``load_seq``, ``change`` ('new' or 'cleared') and ``read_before`` (0 or 1)."""
    seen = F.col("loaded_at") <= F.lit(previous_run)
    raised = [line_alarms(rows, s).where("alarm = 1").select("load_seq", F.lit(True).alias(name))
              for rows, name in ((raw.where(seen), "before"), (raw, "now"))]
    changed = raised[0].join(raised[1], "load_seq", "full").where("before is null or now is null")
    return changed.join(raw.select("load_seq", seen.cast("int").alias("read_before")), "load_seq").select(
        "load_seq", F.when(F.col("now"), "new").otherwise("cleared").alias("change"), "read_before")


def run_categories_apart(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str | None = None,
                         at_once: int = 4, s: Settings = DEFAULT) -> DataFrame:
    """Detection for each of the ``requests`` (``request_seq``, ``requested_name``, ``keyword``) on its own.

    Features are built once on all lines. Then every request is a run of its own, a few ``at_once``, that
    writes its lines (as ``category_line_alarms``) to ``request_seq=<n>`` in ``out_dir``. A run that ends in an
    error leaves the others alone. Returns one row per request: ``outcome`` ('done', 'empty' if it matches no
    category, 'failed'), the ``lines`` written and the ``alarms`` among them that no exemption covers, the
    ``seconds`` that this request took, and the ``error``, if any. Requests are a short list, kept on the driver."""
    out_dir = out_dir or new_table_path(spark, "category_runs")
    raw, entries = _load(spark, data_dir)
    clean = materialize(clean_lines(raw, s), "clean")
    features = materialize(build_features(clean, s), "features")
    categories = materialize(clean.select("four_cat_name").distinct(), "categories")
    whitelist = materialize(resolve_whitelist(entries), "whitelist")
    columns = "request_seq long, requested_name string, keyword string"

    def detect(request: Row) -> tuple[str, int, int]:
        found = match_categories(spark.createDataFrame([request], columns), categories).select("four_cat_name").distinct().collect()
        if not found:
            re.compile(request.keyword or request.requested_name)  # a wrong pattern matches nothing, but is an error
            return "empty", 0, 0
        lines = features.where(F.col("four_cat_name").isin([r.four_cat_name for r in found]))
        scored = rule_and_density_scores(materialize(_slice_rules(lines, s), "category_lines"), s)
        path = os.path.join(out_dir, f"request_seq={request.request_seq}")
        _line_verdicts(scored.withColumn("request_seq", F.lit(request.request_seq)), whitelist, s).drop("request_seq").write.parquet(path)
        written = spark.read.parquet(path).agg(F.count("*"), F.count_if((F.col("alarm") == 1) & (F.col("whitelisted") == 0))).first()
        return "done", *written

    def timed(request: Row) -> tuple:
        started, error = time.monotonic(), None
        try:
            result = detect(request)
        except Exception as problem:  # whatever it is, it must not stop the other requests
            result, error = ("failed", 0, 0), f"{type(problem).__name__}: {problem}"
        return request.request_seq, request.requested_name, *result, round(time.monotonic() - started, 3), error

    asked = requests.select("request_seq", "requested_name", "keyword").orderBy("request_seq").collect()
    with ThreadPoolExecutor(at_once) as pool:
        outcomes = list(pool.map(timed, asked))
    return spark.createDataFrame(outcomes, "request_seq long, requested_name string, outcome string, lines long, alarms long, "
                                           "seconds double, error string")


def scheduled_category_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           s: Settings = DEFAULT) -> DataFrame:
    """A run of its own for every request of the stored list; returns their outcomes, counts and times."""
    return run_categories_apart(spark, data_dir, read_category_requests(spark, data_dir), out_dir, s=s)
