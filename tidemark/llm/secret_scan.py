"""Find credentials in whole texts: by their form, and by the entropy of what they are made of.

Form: assignments to names such as ``password`` or ``api_key``, cloud access
keys, and long hexadecimal strings. Entropy: every long unbroken string of one
character class (hexadecimal, alphanumeric of one or both letter cases, or base64) is read by a sliding
window; the counts of the characters in the window are updated as one enters
and one leaves, and the string is a secret when the Shannon entropy of some
window reaches its class's threshold, whatever stands next to it. Strings that an
allow-list knows to be harmless (links, paths, mail addresses, identifiers of
public form, placeholders) are not reported. The query and the user part of a
link are read like other text, as they may hold keys.

Everything is DataFrame expressions. Positions count code points, ends are
exclusive. A null text counts as empty and has no spans; repeated rows each get
their own result; an empty table gives no rows. ``redact`` keeps all columns;
its own working names start with ``_secret``.
"""

from __future__ import annotations

from math import log2
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,})$"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Repeated groups never give back what they took (``++``): otherwise Java keeps a stack frame for each repetition.
#: Links up to their query, mail addresses, and paths. Labels of a host without a scheme are shorter than any key.
LINK = (
    r"(?<![A-Za-z0-9+/_.-])(?:[A-Za-z][A-Za-z0-9+.]{1,9}://(?![^\s/?#]*+@)|www\.|(?:[a-z0-9-]{1,19}+\.)++[a-z]{2,6}(?=/))"
    r"""[^\s?#"'<>]*+"""
)
ADDRESS = r"(?<![A-Za-z0-9._%+/:-])(?:mailto:)?[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATH = r"""(?<![A-Za-z0-9+/_-])/[a-z_.-]{2,}+/[^\s:?#"'<>]*+"""
PLACE = f"{LINK}|{ADDRESS}|{PATH}"
#: Places, and all other unbroken strings of at least 20 characters that hold a digit.
CANDIDATE = (
    PLACE + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+(?:={1,2}+(?![A-Za-z0-9+/_-]))?+"
)
WINDOW = 20
#: What candidates are made of.
ALPHABET = ascii_letters + digits + "+/_=-"
#: Class, the characters that make it up, and the bits a window must reach.
CLASSES = (
    ("hex", "^[0-9a-fA-F]+$", 3.2),
    ("one case", "^([0-9a-z]+|[0-9A-Z]+)=*$", 3.4),
    ("alphanumeric", "^[0-9A-Za-z]+$", 3.7),
    ("base64", "^.+$", 3.9),
)
#: UUIDs, dates and numbers with separators, parts of paths and hyphenated words, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9_+/=-]+$|^[A-Za-z]*[0-9]+$"
    r"|^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$|^([A-Za-z]++|[0-9]++)([-_/+]([A-Za-z]++|[0-9]++))++$"
    r"|^[-_/]*(([A-Z]?[a-z]+|[A-Z]+)[0-9]{0,3}|[0-9]+)([-_/]++(([A-Z]?[a-z]+|[A-Z]+)[0-9]{0,3}+|[0-9]++))++[-_/]*$"
    r"|(?i:example|placeholder|changeme|xxxx|0000000|1234567)"
)


#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:int,rank:int,end:int,kind:string,match:string>"


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` as an array of ``SPAN``."""

    def step(acc: Column, lengths: Column) -> Column:
        # Only numbers are gathered here, as each step copies what there is so far.
        start = acc["at"] + lengths["gap"]
        return F.struct(start + lengths["match"], F.concat(acc["starts"], F.array(start)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The lengths of what lies between the matches give their places.
    gaps = F.slice(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)), F.lit(1), F.size(found))
    lengths = F.zip_with(found, gaps, lambda match, gap: F.struct(F.length(match).alias("match"), gap.alias("gap")))
    starts = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), step)["starts"]

    def span(match: Column, start: Column) -> Column:
        return F.struct(start, F.lit(KINDS.index(kind)), start + F.length(match), F.lit(kind), match).cast(SPAN)

    return F.when(text.rlike(pattern), F.zip_with(found, starts, span)).otherwise(F.array().cast(f"array<{SPAN}>"))


def window_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` characters in a row.

    With c the count of a character in the window of n, entropy is
    log2(n) - sum(c log2 c) / n. Each step changes one count by one, and the sum
    by that character's part in it. The counts are five bits each, twelve to a number.
    """
    state = "struct<counts:array<long>,sum:double,low:double>"
    parts = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    units = F.array(*[F.lit(32**k).cast("long") for k in range(12)])

    def place(char: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), char) - 1
        return F.struct(F.floor(code / 12).cast("int").alias("number"), F.get(units, code % 12).alias("unit"))

    def moves(chars: Column, i: Column) -> Column:
        leaves = F.struct(F.get(chars, i - WINDOW).alias("char"), F.lit(-1).alias("by"), F.lit(False).alias("full"))
        enters = F.struct(F.get(chars, i).alias("char"), F.lit(1).alias("by"), (i >= WINDOW - 1).alias("full"))
        return F.when(i >= WINDOW, F.array(leaves, enters)).otherwise(F.array(enters))

    def step(acc: Column, move: Column) -> Column:
        char = move["char"]
        count = (F.call_function("div", F.get(acc["counts"], char["number"]), char["unit"]) % 32).cast("int")
        total = acc["sum"] + F.get(parts, count + move["by"]) - F.get(parts, count)
        counts = F.transform(acc["counts"], lambda n, at: F.when(at == char["number"], n + move["by"] * char["unit"]).otherwise(n))
        return F.struct(counts, total, F.when(move["full"], F.least(acc["low"], total)).otherwise(acc["low"]))

    def lowest(chars: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), 6), F.lit(0.0), F.lit(float("inf"))).cast(state)
        places = F.sequence(F.lit(0), F.length(string) - 1)
        return F.aggregate(F.flatten(F.transform(places, lambda i: moves(chars, i))), start, step)["low"]

    # As the argument of a function, the characters are split off once and not for every place.
    chars = F.array(F.transform(F.split(string, ""), place))
    return log2(WINDOW) - F.transform(chars, lowest)[0] / WINDOW


def is_random(string: Column) -> Column:
    """Whether a window of the string reaches the threshold of the string's character class."""
    bits = F.coalesce(*[F.when(string.rlike(chars), F.lit(least)) for _, chars, least in CLASSES])
    return ~string.rlike(f"^(?:{PLACE})$") & ~string.rlike(ALLOWED) & string.rlike("[A-Za-z]") & (window_entropy(string) >= bits)


def with_secrets(docs: DataFrame, column: str = "_secret_spans") -> DataFrame:
    """Add all spans of ``text``, by start and then by kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        spans(text, ASSIGNMENT, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED_VALUE, 1)) > 0
    )
    random = F.filter(spans(text, CANDIDATE, "entropy"), lambda s: is_random(s["match"]))
    formed = F.concat(assigned, spans(text, ACCESS_KEY, "access"), spans(text, HEX, "hex"))

    def apart(span: Column) -> Column:
        return ~F.exists("_secret_formed", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    return (
        docs.withColumn("_secret_formed", formed)
        .withColumn("_secret_random", random)
        .withColumn(column, F.array_sort(F.concat("_secret_formed", F.filter("_secret_random", apart))))
        .drop("_secret_formed", "_secret_random")
    )


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark`` and set ``n_chars`` to the new length."""
    text, state = F.col("text"), "struct<at:int,out:string>"

    def step(acc: Column, span: Column) -> Column:
        kept = F.concat(acc["out"], F.substr(text, acc["at"] + 1, span["start"] - acc["at"]), F.lit(mark))
        overlaps = span["start"] < acc["at"]
        return F.struct(F.greatest(acc["at"], span["end"]), F.when(overlaps, acc["out"]).otherwise(kept)).cast(state)

    done = F.aggregate("_secret_spans", F.struct(F.lit(0), F.lit("")).cast(state), step)
    clean = with_secrets(docs).withColumn("_secret_done", F.when(F.size("_secret_spans") > 0, done))
    rest = F.substr(text, F.col("_secret_done.at") + 1, F.length(text))
    new = F.when(F.col("_secret_done").isNull(), text).otherwise(F.concat("_secret_done.out", rest))
    length = F.when(F.col("_secret_done").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.withColumn("text", new).withColumn("n_chars", length).select(*docs.columns)


def scanned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    found = with_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    formed = F.filter("_secret_spans", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("_secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(formed), 256).alias("base_sha256"),
        listed(F.col("_secret_spans")).alias("spans"),
        count("entropy"),
    )
