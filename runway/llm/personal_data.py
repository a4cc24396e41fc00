"""Personal data in texts: strict patterns first, then identifiers found by their surroundings.

Pattern matches (e-mail and IP addresses, card and phone numbers) are the seeds. The words beside
them form lexical patterns, alone and together with the shape of what they surround. A pattern is trusted
by the share of its distinct values that are already known to be personal data; trusted patterns
then vouch for the other values they surround, which makes further patterns trustworthy, until
nothing new is found. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

# Each match begins where a run of its characters begins, or where the match before it ended. No
# start inside a run can succeed where the run's own start fails, so long runs are read only once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 16 to 19 digits, each at most one space or hyphen after the last, and not part of a longer run.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Any other word with a digit in it.
NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"
# How much text beside a value is looked at for the neighbouring word.
NEARBY = 48
BLOCK = 64

TRUST = 0.9
LEAST_VALUES = 5


def _matches(text: Column, pattern: str, kind: str, possible: Column) -> tuple[Column, Column]:
    """The texts between the matches of a pattern, and the matches."""
    none = F.array().cast("array<string>")
    return (F.when(possible, F.split(text, pattern, -1)).otherwise(none).alias(f"{kind}_between"),
            F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none).alias(f"{kind}_found"))


def _spans(kind: str) -> Column:
    """Matches with their code-point positions and the text beside them."""
    between, found = F.col(f"{kind}_between"), F.col(f"{kind}_found")

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        F.get(found, i).alias("value"), F.right(F.get(between, i), F.lit(NEARBY)).alias("before"),
                        F.left(F.get(between, i + 1), F.lit(NEARBY)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")).cast(
            f"struct<at:int,spans:array<{SPAN}>>")

    def block(done: Column, first: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        start = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        places = F.sequence(first, F.least(first + BLOCK - 1, F.size(found) - 1))
        return F.concat(done, F.array(F.aggregate(places, start, step)))

    # Adding to an array copies it, so matches are gathered in short blocks.
    blocks = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)), F.array().cast(f"array<struct<at:int,spans:array<{SPAN}>>>"), block)
    return F.when(F.size(found) > 0, F.flatten(F.transform(blocks, lambda b: b["spans"]))).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: span["value"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}$"),
    "card": lambda span: _passes_luhn(span["value"]),
    "phone": lambda span: F.length(_digits(span["value"])).between(8, 15),
}


def place_matches(documents: DataFrame, patterns: dict[str, tuple[str, Column]], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """A column of spans for each named pattern, leftmost matches first, beside the id.

    ``patterns`` maps a name to a regular expression and a cheap condition on the column ``text``
    without which it cannot match. Positions count code points, ends are exclusive.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    found = texts.select(id_column, *[c for kind, (pattern, possible) in patterns.items()
                                      for c in _matches(F.col("text"), pattern, kind, possible)])
    return found.select(id_column, *[_spans(kind).alias(kind) for kind in patterns])


def match_identifiers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Matches of the strict patterns and other numbered words: (id, spans, numbered).

    ``spans`` are ordered by kind and start. Null and empty texts have none.
    """
    text = F.col("text")
    placed = place_matches(documents, {
        "email": (EMAIL, text.contains("@")), "ip": (IP, text.rlike(r"[0-9]\.[0-9]")),
        "card": (CARD, text.rlike("[0-9][0-9 -]{14}")), "phone": (PHONE, text.contains("+")),
        "numbered": (NUMBERED, text.rlike("[0-9]"))}, id_column, text_column)
    return placed.select(id_column, F.concat(*[F.filter(kind, VALID[kind]) for kind in KINDS]).alias("spans"),
                         "numbered")


def _surroundings(values: DataFrame) -> DataFrame:
    """A row for each distinct pattern and value: the word on one side plus the value's shape."""
    shape = F.regexp_replace(F.regexp_replace(F.col("span.value"), r"\p{L}+", "a"), "[0-9]+", "9")
    sides = F.array(F.concat(F.lit("< "), F.lower(F.regexp_extract("span.before", r"(\S++)\s*+$", 1))),
                    F.concat(F.lit("> "), F.lower(F.regexp_extract("span.after", r"^\s*+(\S++)", 1))))
    return (values.select("kind", F.col("span.value").alias("value"), shape.alias("shape"),
                          F.explode(sides).alias("side"))
            .filter(F.length("side") > 2)
            .groupBy("side", "shape", "value").agg(F.max("kind").alias("kind")))


def discover(found: DataFrame, id_column: str = "doc_id", trust: float = TRUST,
             least_values: int = LEAST_VALUES) -> DataFrame:
    """Values that trusted surroundings vouch for: (value, kind).

    ``found`` comes from ``match_identifiers``. A pattern is trusted when at least ``least_values``
    of its distinct values are known and these are at least ``trust`` of all its values. A word
    beside values of many shapes can be trusted by itself, or for one shape only.
    """
    seeds = found.select(F.explode("spans").alias("span")).select("span", F.col("span.kind").alias("kind"))
    # A numbered word that overlaps a match is part of it, not another value.
    free = F.filter("numbered", lambda word: ~F.exists(
        "spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])))
    others = found.select(F.explode(free).alias("span")).select("span", F.lit(None).cast("string").alias("kind"))
    edges = cut_lineage(_surroundings(seeds.unionByName(others)).withColumn("seed", F.col("kind").isNotNull()))

    def vouched(*pattern: str) -> DataFrame:
        patterns = edges.groupBy(*pattern).agg(
            F.count("*").alias("values"), F.count("kind").alias("known"), F.mode("kind").alias("likely"))
        trusted = patterns.filter((F.col("known") >= least_values) & (F.col("known") < F.col("values"))
                                  & (F.col("known") >= trust * F.col("values")))
        return edges.filter(F.col("kind").isNull()).join(trusted, list(pattern)).select("value", "likely")

    # Every pass makes at least one more value known, so this ends.
    while True:
        new = cut_lineage(vouched("side").unionByName(vouched("side", "shape")).groupBy("value").agg(F.min("likely").alias("likely")))
        if new.isEmpty():
            break
        edges = cut_lineage(edges.join(new, "value", "left").select(
            "side", "shape", "value", F.coalesce("kind", "likely").alias("kind"), "seed"))
    return edges.filter(~F.col("seed") & F.col("kind").isNotNull()).groupBy("value").agg(F.min("kind").alias("kind"))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       trust: float = TRUST, least_values: int = LEAST_VALUES) -> DataFrame:
    """Personal data in each document: (id, spans, added).

    ``spans`` are the strict matches and ``added`` those found by their surroundings, as arrays of
    (kind, start, end, value, before, after) in order of kind and start. Texts that are null, empty
    or clean have empty arrays. Repeated rows are answered alike.
    """
    found = cut_lineage(match_identifiers(documents, id_column, text_column))
    new = discover(found, id_column, trust, least_values)
    none = F.array().cast(f"array<{SPAN}>")
    if new.isEmpty():
        return found.select(id_column, "spans", none.alias("added"))
    free = F.filter("numbered", lambda word: ~F.exists(
        "spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])))
    words = found.select(id_column, F.explode(F.array_distinct(free)).alias("span"))
    span = F.struct(F.col("kind"), *[F.col(f"span.{name}").alias(name) for name in ("start", "end", "value", "before", "after")])
    added = (words.join(new, words["span.value"] == new["value"]).groupBy(id_column)
             .agg(F.array_distinct(F.collect_list(span)).alias("added")))
    return found.join(added, id_column, "left").select(
        id_column, "spans", F.coalesce("added", none).cast(f"array<{SPAN}>").alias("added"))


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def in_order(spans: Column) -> Column:
    """Spans by kind, in the order of ``KINDS``, then start."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_sort(keyed)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(in_order(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first holds."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        new = F.struct(span["end"].alias("at"), parts.alias("parts"))
        return F.when(span["start"] >= state["at"], new).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
