"""Secrets in texts: credentials that a pattern proves, and weak ones that other parts confirm.

Assigned passwords and tokens, access identifiers and long hexadecimal runs are reported
wherever they stand. A bare 40-character key or a service address is common in harmless text,
so these weak candidates are reported only if a complementary part stands within the same
scope: a key near an access identifier, an address near an access identifier or an assigned
secret. The two sides meet in an interval join on scopes of a text.

All steps are DataFrame operations. Places count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Patterns by kind, with the group whose length counts and its least length. In the order in which spans that start together are listed.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "key": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "address": (r"""https?://[^\s"'<>]+""", 0, 10),
}
BASE = ("assign", "access", "hex")
#: What confirms each weak kind.
CONFIRMED_BY = {"key": ("access",), "address": ("access", "assign")}
#: Characters between two parts of one credential at most.
SCOPE = 400


def _matches(text: Column, kind: str) -> Column:
    """For each match of a pattern: length of the text before it since the last match, own length, and length that counts."""
    pattern, group, _ = PATTERNS[kind]
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    parts = F.arrays_zip(
        lengths(F.split(text, pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("counted"),
    )
    return F.when(text.rlike(pattern), parts)


def find_parts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every match of every pattern: (key, kind, start, end), weak candidates included."""
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), _matches(F.col(text), k).alias("parts")) for k in PATTERNS))
    found = docs.select(key, F.explode(kinds).alias("k")).select(key, "k.kind", F.posexplode("k.parts").alias("n", "part"))
    before = Window.partitionBy(key, "kind").orderBy("n")
    ends = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(before)
    least = F.create_map(*(x for k, (_, _, n) in PATTERNS.items() for x in (F.lit(k), F.lit(n))))
    spans = found.withColumn("end", ends).where(F.col("part.counted") >= least[F.col("kind")])
    return spans.select(key, "kind", (F.col("end") - F.col("part.size")).alias("start"), "end")


def confirmed(parts: DataFrame, key: str = "doc_id", scope: int = SCOPE) -> DataFrame:
    """The weak candidates with a complementary part at most ``scope`` characters away.

    A text is cut into cells of that length. A candidate, which may be a very long address, lies in
    every cell that it touches, and a part offers itself to all cells that its scope reaches.
    """
    proofs = F.create_map(*(x for k, by in CONFIRMED_BY.items() for x in (F.lit(k), F.array(*map(F.lit, by)))))
    weak = parts.where(F.col("kind").isin(*CONFIRMED_BY))
    weak = weak.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    strong = parts.where(F.col("kind").isin(*{k for by in CONFIRMED_BY.values() for k in by}))
    reach = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    strong = strong.select(F.col(key).alias("in"), F.col("kind").alias("proof"), F.col("start").alias("from"), F.col("end").alias("to"), F.explode(reach).alias("cell2"))
    near = (F.col("start") <= F.col("to") + scope) & (F.col("end") >= F.col("from") - scope)
    return weak.join(strong, (F.col(key) == F.col("in")) & (F.col("cell") == F.col("cell2")) & near & F.array_contains(proofs[F.col("kind")], F.col("proof")), "left_semi").drop("cell").distinct()


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, spans), an array of (start, order, kind, end) in the order of ``PATTERNS``.

    Null and empty texts have no spans. Keys are expected to be unique and not null.
    """
    parts = find_parts(docs, key, text).checkpoint()
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    spans = parts.where(F.col("kind").isin(*BASE)).unionByName(confirmed(parts, key))
    listed = spans.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    return docs.select(key).join(listed, key, "left").withColumn("spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,order:int,kind:string,end:bigint>>)")))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
