"""Finds credentials in text, with DataFrame functions only.

Three patterns stand on their own: an assignment to a password-like name, a
cloud access key and a long hexadecimal string. Four more are weak and would
flag harmless text alone: a login name, a random-looking string, an address and
a short value assigned to a password-like name. Those are reported only where
complementary parts of one credential lie close together in one scope (a block
of text without a blank line): a random-looking string near an identifier, a
short password near an identifier or address, and either of those near a secret.

Each pattern's matches leave the scan as one small row per document; positions
are running sums over those rows, and the parts are linked by an interval join
on stretches of text, so no step compares all parts of a document in pairs.

Defined results for odd rows: null text counts as empty; rows that repeat id
and text each return the same result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.common import LAST_ID, read_table, written

# Kinds in the order in which spans with the same start are listed: a pattern
# for Java's regular expressions, the group that holds the value, and the
# value's least length.
PATTERNS = {
    "assign": (
        r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "identifier": (
        r"""\b((?i)access_?key(?:_?id)?|client_?id|account|user_?name|user|login)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@=-]+)""",
        2,
        3,
    ),
    "random": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
    "endpoint": (r"""\b[a-z][a-z0-9+.-]{1,15}://[^\x20\x09-\x0D"'<>]+""", 0, 8),
}
KINDS = list(PATTERNS)
BASE = KINDS[:3]
# Assigned values too short to stand on their own; found by the pattern of "assign".
SHORT = "short"
NAMES = [*KINDS, SHORT]
BLANK_LINE = "\n\n"


def _looks_random(value: Column) -> Column:
    """Digits among letters of both cases, or among letters alone without the
    marks that join words in paths and titles."""
    both_cases = value.rlike("[a-z]") & value.rlike("[A-Z]")
    return value.rlike("[0-9]") & (both_cases | (value.rlike("[A-Za-z]") & ~value.rlike("[^A-Za-z0-9]")))


def _matches(kind: str) -> Column:
    """Matches of a pattern, each with the length of the text since the one
    before and the number of blank lines in that text."""
    pattern, group, _ = PATTERNS[kind]
    text = F.col("text")
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(
            F.length(gap).alias("length"),
            ((F.length(gap) - F.length(F.replace(gap, F.lit(BLANK_LINE), F.lit("")))) / 2).cast("int").alias("breaks"),
        ),
    )
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.zip_with(
        F.arrays_zip(whole.alias("whole"), value.alias("value")),
        gaps,
        lambda match, gap: F.struct(
            gap["length"].alias("gap"),
            gap["breaks"].alias("breaks"),
            F.length(match["whole"]).alias("length"),
            F.length(match["value"]).alias("value_length"),
            _looks_random(match["value"]).alias("mixed"),
        ),
    )
    # The last gap has no match after it.
    return F.when(text.rlike(pattern), F.slice(found, 1, F.size(whole)))


def _spans(scanned: DataFrame) -> DataFrame:
    """One row per match that is long enough, or short but assigned: kind, scope,
    start and end."""

    def numbered(n: int, kind: str) -> Column:
        found = F.coalesce(F.col(kind), F.array().cast(scanned.schema[kind].dataType))
        return F.transform(found, lambda m, i: F.struct(F.lit(n).alias("kind"), i.alias("nth"), m.alias("m")))

    matches = F.concat(*[numbered(n, kind) for n, kind in enumerate(KINDS)])
    before = Window.partitionBy("id", "version", "kind").orderBy("nth")
    rows = scanned.select("id", "version", *KINDS).distinct().select("id", "version", F.inline(matches))
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(before)
    least = F.element_at(F.array(*[F.lit(PATTERNS[k][2]) for k in KINDS]), F.col("kind") + 1)
    short = (F.col("kind") == KINDS.index("assign")) & (F.col("m.value_length") < least)
    return (
        rows.select(
            "id",
            "version",
            F.when(short, F.lit(NAMES.index(SHORT))).otherwise(F.col("kind")).alias("kind"),
            F.sum("m.breaks").over(before).alias("scope"),
            (end - F.col("m.length")).alias("start"),
            end.alias("end"),
            (short | (F.col("m.value_length") >= least)).alias("long_enough"),
            F.col("m.mixed").alias("mixed"),
        )
        .where(F.col("long_enough") & ((F.col("kind") != KINDS.index("random")) | F.col("mixed")))
        .drop("long_enough", "mixed")
    )


def _near(parts: DataFrame, others: DataFrame, reach: int, how: str = "left_semi") -> DataFrame:
    """Parts that start within ``reach`` characters of one of ``others`` in the
    same scope; with ``left_anti``, the rest."""
    width = max(reach, 256)
    stretches = F.sequence(F.floor((F.col("start") - reach) / width), F.floor((F.col("end") + reach) / width))
    others = others.select("id", "version", "scope", F.explode(stretches).alias("stretch"), "start", "end").alias("o")
    parts = parts.withColumn("stretch", F.floor(F.col("start") / width)).alias("p")
    joined = parts.join(
        others,
        (F.col("p.id") == F.col("o.id"))
        & (F.col("p.version") == F.col("o.version"))
        & (F.col("p.scope") == F.col("o.scope"))
        & (F.col("p.stretch") == F.col("o.stretch"))
        & (F.col("p.start") >= F.col("o.start") - reach)
        & (F.col("p.start") < F.col("o.end") + reach),
        how,
    )
    return joined.drop("stretch")


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, an array of (start, kind
    number, kind, end) in order, in characters with the end exclusive."""
    scanned = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
            F.xxhash64("text").alias("version"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).select("doc_id", "id", "version", *[_matches(kind).alias(kind) for kind in KINDS]),
        "secret-matches",
    )
    spans = written(_spans(scanned), "secret-spans")
    of = lambda *kinds: spans.where(F.col("kind").isin([NAMES.index(k) for k in kinds]))
    # Weak parts inside a finding that stands on its own say nothing new.
    weak = lambda kind: _near(of(kind), of(*BASE), 0, "left_anti")
    random = _near(weak("random"), of("access", "identifier"), reach)
    partners = weak("identifier").unionByName(weak("endpoint"))
    weak_secrets = random.unionByName(_near(weak(SHORT), partners, reach))
    secrets = of("assign").unionByName(_near(of("hex"), of("access", "identifier"), reach)).unionByName(weak_secrets)
    reported = of(*BASE).unionByName(weak_secrets).unionByName(_near(partners, secrets, reach))
    names = F.array(*[F.lit(k) for k in NAMES])
    span = F.struct("start", "kind", F.element_at(names, F.col("kind") + 1).alias("name"), "end")
    by_document = reported.groupBy("id", "version").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    none = F.array().cast(by_document.schema["spans"].dataType)
    return (
        scanned.select("doc_id", "id", "version")
        .join(by_document, ["id", "version"], "left")
        .select("doc_id", F.coalesce("spans", none).alias("spans"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of each kind that stands on its
    own, a digest of those spans, and all spans as ``kind:start:end``."""
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["name"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"] < len(BASE))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"),
        text(spans).alias("spans"),
    )
