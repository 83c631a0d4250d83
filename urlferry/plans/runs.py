"""Submitted copy runs: argument parsing, manifest resolution, URL sets.

A run is one command line ``PATHS OUTPUT [options]``. Everything here is
declarative DataFrame code: the argument list is parsed by a native
``aggregate`` fold, and PATHS globs are resolved by an equi-join (see
``urlferry.functions.globs``), so the work spreads over the cluster however
many runs and manifests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlferry.functions.globs import glob_key, glob_like_pattern, path_prefixes, slash_count
from urlferry.functions.urls import clean_line, is_valid_url, strip_trailing_slash

# Options that take a decimal value, with the type the value must fit.
VALUE_OPTIONS = {"-buffer_size": "int", "-block_size": "bigint", "-replication": "int"}
# The two mode flags; giving both is refused.
FLAG_OPTIONS = ("-overwrite", "-append")
# Defaults of the value options: 16 KiB buffer, 64 MiB block, replication 2.
DEFAULT_OPTIONS = {"buffer_size": 16384, "block_size": 67108864, "replication": 2}

RUN_ARGS_COLUMNS = (
    "run_id", "accepted", "reject_reason", "mode", "buffer_size", "block_size",
    "replication", "output_dir",
)


def _fold_options(argv):
    """Fold the option tokens after PATHS and OUTPUT into one struct."""
    tokens = F.slice(argv, 3, F.greatest(F.size(argv) - 2, F.lit(0)))
    none = F.lit(None).cast("string")
    init = F.struct(
        none.alias("pending"),
        F.lit(False).alias("overwrite"),
        F.lit(False).alias("append"),
        none.alias("buffer_size"),
        none.alias("block_size"),
        none.alias("replication"),
        F.lit(False).alias("unknown"),
        F.lit(False).alias("bad"),
    )
    known = list(VALUE_OPTIONS) + list(FLAG_OPTIONS)

    def step(acc, tok):
        pending = acc["pending"]
        taking = pending.isNotNull()
        value_ok = F.lit(False)
        for opt, typ in VALUE_OPTIONS.items():
            fits = tok.rlike(r"^[+-]?[0-9]+$") & tok.try_cast(typ).isNotNull()
            value_ok = F.when(pending == opt, fits).otherwise(value_ok)
        fields = [
            F.when(taking, none).when(tok.isin(*VALUE_OPTIONS), tok).otherwise(none).alias("pending"),
            (acc["overwrite"] | (~taking & (tok == "-overwrite"))).alias("overwrite"),
            (acc["append"] | (~taking & (tok == "-append"))).alias("append"),
        ]
        for opt in VALUE_OPTIONS:
            name = opt[1:]
            fields.append(F.when(taking & (pending == opt), tok).otherwise(acc[name]).alias(name))
        fields.append((acc["unknown"] | (~taking & ~tok.isin(*known))).alias("unknown"))
        fields.append((acc["bad"] | (taking & ~value_ok)).alias("bad"))
        return F.struct(*fields)

    return F.aggregate(tokens, init, step)


def match_manifest_paths(items: DataFrame, paths: DataFrame) -> DataFrame:
    """Join glob items to the manifest paths they match.

    ``items`` has ``run_id``, ``pos`` and ``item``; ``paths`` has
    ``manifest_path``. Returns one row per (run_id, pos, manifest_path) match.
    """
    it = items.select(
        "run_id", "pos", "item",
        glob_key("item").alias("gkey"),
        slash_count("item").alias("slashes"),
        glob_like_pattern("item").alias("pattern"),
    )
    ps = paths.select(
        "manifest_path",
        slash_count("manifest_path").alias("slashes"),
        F.explode(path_prefixes("manifest_path")).alias("gkey"),
    )
    joined = it.join(ps, ["gkey", "slashes"])
    return joined.where(F.expr("manifest_path LIKE pattern ESCAPE '\\\\'")).select(
        "run_id", "pos", "manifest_path"
    )


def paths_items(runs: DataFrame) -> DataFrame:
    """The PATHS items of each run: argv[0] split on ',', with positions."""
    return runs.select(
        "run_id", F.posexplode(F.split(F.get("argv", F.lit(0)), ",", -1)).alias("pos", "item")
    )


def resolve_manifest_globs(runs: DataFrame, paths: DataFrame) -> DataFrame:
    """Per run, every manifest path its PATHS argument matches, with how many
    of its items match it. Runs that match nothing give no rows."""
    m = match_manifest_paths(paths_items(runs), paths.select("manifest_path").distinct())
    return m.groupBy("run_id", "manifest_path").agg(F.count("*").cast("int").alias("n_items_matched"))


def parse_run_args(runs: DataFrame, paths: DataFrame) -> DataFrame:
    """Parse each run's raw argv into mode and options, or a reject reason.

    Reasons, first that applies: 'unknown_option', 'bad_value',
    'both_modes' (-append with -overwrite, refused before anything is read),
    'no_input' (no PATHS item matches a manifest in ``paths``).
    """
    has_input = (
        match_manifest_paths(paths_items(runs), paths.select("manifest_path").distinct())
        .select("run_id").distinct().withColumn("has_input", F.lit(True))
    )
    folded = runs.select("run_id", "argv", _fold_options(F.col("argv")).alias("o"))
    o = F.col("o")
    reason = (
        F.when(o["unknown"], "unknown_option")
        .when(o["bad"] | o["pending"].isNotNull(), "bad_value")
        .when(o["overwrite"] & o["append"], "both_modes")
        .when(F.col("has_input").isNull(), "no_input")
    )
    accepted = reason.isNull()
    mode = F.when(o["append"], "resume").when(o["overwrite"], "overwrite").otherwise("error")
    cols = [
        F.col("run_id"),
        accepted.alias("accepted"),
        reason.alias("reject_reason"),
        F.when(accepted, mode).alias("mode"),
    ]
    for opt, typ in VALUE_OPTIONS.items():
        name = opt[1:]
        val = F.coalesce(o[name].try_cast(typ), F.lit(DEFAULT_OPTIONS[name]).cast(typ))
        cols.append(F.when(accepted, val).alias(name))
    cols.append(F.element_at("argv", 2).alias("output_dir"))
    return folded.join(has_input, "run_id", "left").select(*cols)


def clean_manifest_rows(lines: DataFrame) -> DataFrame:
    """Manifest lines as URLs: cleaned, blanks dropped, repeats kept."""
    return lines.withColumn("url", clean_line("line")).where(F.col("url") != "")


def run_urls(runs: DataFrame, lines: DataFrame, valid_only: bool = True) -> DataFrame:
    """Distinct clean URLs of the manifests each run's PATHS matches, with the
    run's output directory (``target_dir``, trailing '/' removed)."""
    paths = lines.select("manifest_path").distinct()
    matched = resolve_manifest_globs(runs, paths).select("run_id", "manifest_path")
    rows = clean_manifest_rows(lines.select("manifest_path", "line"))
    if valid_only:
        rows = rows.where(is_valid_url("url"))
    urls = matched.join(rows.select("manifest_path", "url"), "manifest_path").select("run_id", "url").distinct()
    dirs = runs.select("run_id", strip_trailing_slash(F.element_at("argv", 2)).alias("target_dir"))
    return urls.join(dirs, "run_id")
