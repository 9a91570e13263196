"""Credentials in texts: strong single findings and linked multipart ones.

Strong kinds (an assignment to a secret-like name, an access key id, a long
hex run) are reported wherever they occur.  Weak parts - a bare high-entropy
string, also over many lines, an account name, a service endpoint - say little alone.  They are
reported only when complementary parts stand close together: a bare string
next to an access key id, an account name or an endpoint, and an account name
or endpoint next to a bare string or a strong finding.

All work is SQL expressions.  Positions are code points, ends exclusive.
A NULL or empty text has no findings; a repeated row gets the same findings
as its twin; ties cannot arise, since spans of one kind never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import checkpoint_root

#: Strong kinds in report order: pattern and the group that must be long enough.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
_MIXED = r"(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
_NEXT_LINE = r"""[\x20\t"'\\]*+\r?\n[\x20\t"']*+"""
_LINE_ENDS = r"""={0,2}+(?=[\x20\t"'\\]*+(?:[\r\n;,)]|\z))"""
#: Weak parts: bare keys mixing cases and digits, account names, endpoints.  A key goes on over
#: lines that hold nothing else; its last line may be short.
WEAK = {
    "bare": (rf"(?<![A-Za-z0-9+/=]){_MIXED}[A-Za-z0-9+/]{{24,}}+={{0,2}}+"
             rf"(?:{_NEXT_LINE}[A-Za-z0-9+/]{{24,}}+{_LINE_ENDS})*+"
             rf"(?:{_NEXT_LINE}(?:{_MIXED}[A-Za-z0-9+/]++|[A-Za-z0-9+/]++(?==|\s*+-----END)){_LINE_ENDS})?+"),
    "account": r"""(?i:client_?id|account_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
    "endpoint": r"""(?i:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]{4,}""",
}
MIN_SECRET = 8
#: Parts with at most so many code points between them belong together.
REACH = 200
#: What must stand near a weak part for it to be reported.
PARTNERS = {
    "bare": ("access", "account", "endpoint"),
    "account": ("bare", "assign", "hex"),
    "endpoint": ("bare", "assign", "hex"),
}
_CHUNK = 256


def running_sum(values: Column) -> Column:
    """Sums of the first 1, 2, ... n numbers of an array.

    Works in blocks, so the cost stays near linear for long arrays.
    """
    def within(block: Column, base: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(block)), lambda i: base + F.aggregate(
            F.slice(block, F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_CHUNK))
    blocks = F.transform(starts, lambda s: F.slice(values, s, F.lit(_CHUNK)))
    zero = F.struct(F.lit(0).cast("long").alias("total"),
                    F.array().cast("array<array<bigint>>").alias("sums"))
    folded = F.aggregate(blocks, zero, lambda acc, b: F.struct(
        (acc["total"] + F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x)).alias("total"),
        F.concat(acc["sums"], F.array(within(b, acc["total"]))).alias("sums")))
    return F.when(F.size(values) > 0, F.flatten(folded["sums"])).otherwise(
        F.array().cast("array<bigint>"))


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind).

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(
        F.length(m).cast("long").alias("own"),
        (F.length(g) + F.length(m)).cast("long").alias("both")))
    ends = running_sum(lengths["both"])
    located = F.zip_with(ends, lengths, lambda e, n: F.struct(
        (e - n["own"]).alias("start"), e.alias("end"), F.lit(kind).alias("kind")))
    if kind == "assign":
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        keep = F.transform(values, lambda v: F.length(v) >= MIN_SECRET)
        located = F.filter(F.zip_with(located, keep, lambda s, k: F.when(k, s)),
                           lambda s: s.isNotNull())
    # most texts have no match: one search is then enough
    return F.when(text.rlike(pattern), located).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"))


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    order = F.create_map(*[x for i, k in enumerate([*STRONG, *WEAK]) for x in (F.lit(k), F.lit(i))])
    ranked = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(order, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 reach: int = REACH) -> DataFrame:
    """One row per row of ``docs``: its id, ``strong`` and ``linked`` span arrays.

    The texts are read once.  The parts of each text are then sorted by position, and
    every weak part looks at the last end of a partner before it and the first start of
    one after it.  So no pairs of parts are formed, however many one text holds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    checkpoint_root(docs.sparkSession)
    parts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("content"),
        F.concat(*[spans(text, k, p) for k, p in STRONG.items()]).alias("strong"),
        F.concat(*[spans(text, k, p) for k, p in WEAK.items()]).alias("weak"),
    ).checkpoint()

    key = ["id", "content"]
    placed = (parts.where(F.size("weak") > 0).dropDuplicates(key)
              .select(*key, F.explode(F.concat("strong", "weak")).alias("s")).select(*key, "s.*"))
    text_parts = Window.partitionBy(*key)
    before = text_parts.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = text_parts.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    near = F.lit(False)
    for kind, partners in PARTNERS.items():
        fits = F.col("kind").isin(*partners)
        last_end = F.max(F.when(fits, F.col("end"))).over(before)
        next_start = F.min(F.when(fits, F.col("start"))).over(after)
        near = near | ((F.col("kind") == kind) & (
            F.coalesce(F.col("start") - last_end <= reach, F.lit(False))
            | F.coalesce(next_start - F.col("end") <= reach, F.lit(False))))
    linked = (placed.withColumn("near", near).where("near").groupBy(*key)
              .agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    on = [F.col(f"d.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key]
    return parts.alias("d").join(linked.alias("l"), on, "left").select(
        F.col("d.id").alias(id_col), "d.content", "d.strong",
        F.coalesce("l.linked", none).alias("linked"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of strong findings by kind, and all spans as text."""
    found = find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in STRONG],
        F.sha2(as_text(F.col("strong")), 256).alias("base_sha256"),
        as_text(F.concat("strong", "linked")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every finding in the text replaced by ``mark``."""
    found = find_secrets(docs, text_col=text_col)
    spots = found.where((F.size("strong") > 0) | (F.size("linked") > 0)).select(
        "doc_id", "content", F.array_sort(F.concat("strong", "linked")).alias("spots")
    ).dropDuplicates(["doc_id", "content"])
    text = F.col(f"d.{text_col}")
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    # overlapping findings are cut as one
    cut = F.aggregate("f.spots", zero, lambda acc, s: F.when(
        s["start"] >= acc["at"], F.struct(s["end"].alias("at"), F.concat(acc["out"], F.array(
            F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
            F.lit(mark))).alias("out"))).otherwise(
        F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))))
    cleaned = F.transform(F.array(cut), lambda c: F.concat(
        F.array_join(c["out"], ""), F.substring(text, (c["at"] + 1).cast("int"), F.length(text))))
    on = (F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
          & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("f.content")))
    return docs.alias("d").join(spots.alias("f"), on, "left").select(*[
        F.when(F.col("f.spots").isNull(), text).otherwise(cleaned[0]).alias(text_col)
        if c == text_col else F.col(f"d.{c}") for c in docs.columns])
