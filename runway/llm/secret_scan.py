"""Leaked credentials in documents, with false alarms removed by a random forest.

Wide patterns collect every long token with a digit in it and every value assigned to a secret's
name, whatever its length and characters. A forest of MLlib trees then tells
secrets from order numbers, hashes in file names and the like, by the token's length, how often
its characters change kind, how much of it is dictionary words, whether it looks like a path, and
the words beside it. Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.llm.personal_data import place_matches
from runway.session import cut_lineage

# A run of at least 16 token characters, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
# Prefixes that issuers put on their keys, and names under which secrets are assigned.
ISSUED = r"^(AKIA[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|sk[-_]|xox[abpr]-|AIza)"
NAME = (r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private)[_-]?key|auth|credentials?)"
        r"(?:[_-]?key)?(?:[_-][a-z0-9_-]{0,40}+)?[\"']?\s*+[=:]\s*+")
ASSIGNED = NAME + "[\"']?$"
# A name with its value: up to the closing quote, or else up to the next space.
ASSIGNMENT = NAME + r"(?:\"[^\"\n]++\"?|'[^'\n]++'?|[^\s\"']\S*+)"
# At least two slashes between words or short numbers.
PATH = r"^(?=.*/.*/)/?(?:[A-Z]?[a-z]+(?:[._-][a-z]+)*[0-9]{0,3}|[0-9]{1,4})(?:/(?:[A-Z]?[a-z]+(?:[._-][a-z]+)*[0-9]{0,3}|[0-9]{1,4}))*/?$"
DICTIONARY = ["access", "admin", "api", "auth", "client", "config", "data", "default", "document", "example", "file",
              "http", "image", "index", "key", "login", "name", "order", "page", "pass", "secret", "session", "test",
              "token", "user", "version", "web", "word"]

FEATURES = ["length", "changes", "digits", "dictionary", "path", "assigned", "quoted", "capitals"]
# Labelled findings that a fit takes at most, on average.
TRAINING_ROWS = 20_000
TREES, DEPTH = 30, 6


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate: (id, start, end, value, before, after), positions in code points."""
    text = F.col("text")
    placed = place_matches(documents, {"token": (CANDIDATE, text.rlike("[0-9]")), "assignment": (ASSIGNMENT, text.rlike("[=:]"))},
                           id_column, text_column)
    # A token inside an assignment is part of its value, not another candidate.
    free = F.filter("token", lambda token: ~F.exists(
        "assignment", lambda span: (span["start"] < token["end"]) & (token["start"] < span["end"])))
    spans = F.concat(free, F.transform("assignment", _assigned_value))
    return placed.select(id_column, F.explode(spans).alias("span")).select(
        id_column, *[f"span.{name}" for name in ("start", "end", "value", "before", "after")])


def _assigned_value(span: Column) -> Column:
    """The span of an assignment cut down to the value, without its quotes."""
    name = F.regexp_extract(span["value"], "^" + NAME + "[\"']?", 0)
    rest = F.substr(span["value"], F.length(name) + 1, F.length(span["value"]))
    quote = F.when(name.rlike("[=:]\\s*\"$"), "\"").when(name.rlike("[=:]\\s*'$"), "'").otherwise("")
    closed = (quote != "") & F.endswith(rest, quote)
    value = F.when(closed, F.left(rest, F.length(rest) - 1)).otherwise(F.regexp_replace(rest, "(?<=.)[,;]+$", ""))
    start = span["start"] + F.length(name)
    end = start + F.length(value)
    return F.struct(F.lit("token").alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"),
                    F.concat(span["before"], name).alias("before"),
                    F.concat(F.substr(rest, F.length(value) + 1, F.length(rest)), span["after"]).alias("after"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numbers the forest decides by; ``value``, ``before`` and ``after`` may be null."""
    value, before = F.coalesce("value", F.lit("")), F.coalesce("before", F.lit(""))
    length = F.length(value)
    share = lambda part: F.when(length > 0, part / length).otherwise(0.0)
    kinds = reduce(lambda text, rule: F.regexp_replace(text, *rule), [("[a-z]+", "~"), ("[A-Z]+", "^"), ("[0-9]+", "#")], value)
    words = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    return findings.withColumns({
        "length": length.cast("double"), "changes": share(F.length(kinds)),
        "digits": share(F.length(F.regexp_replace(value, "[^0-9]", ""))),
        "dictionary": share(length - F.length(words)),
        "path": share(F.length(F.regexp_replace(value, "[^/]", ""))),
        "assigned": before.rlike(ASSIGNED).cast("double"),
        "quoted": F.coalesce(F.left("after", F.lit(1)).isin("\"", "'"), F.lit(False)).cast("double"),
        "capitals": share(F.length(F.regexp_replace(value, "[^A-Z]", "")))})


def rule_label() -> Column:
    """Label of the findings that need no judgement, else null: 1 for issued keys and values
    assigned to a secret's name, 0 for plain numbers and paths made of words. A bare word after a
    name may as well be prose."""
    prose = F.col("value").rlike(r"^\p{L}+[.!?]?$") & ~F.col("before").rlike("[\"']$")
    return (F.when(F.col("value").rlike(ISSUED) | (F.col("before").rlike(ASSIGNED) & ~prose), 1.0)
            .when(F.col("value").rlike("^[0-9-]+$") | F.col("value").rlike(PATH), 0.0))


def judge_findings(findings: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``secret`` (true or false) and ``score`` (0 to 1) to every finding.

    ``labelled`` holds findings with a ``label`` of 1 or 0; the forest learns from about
    ``training_rows`` of them, chosen by a hash. If they all have one label, that is the answer for
    every finding; without any, every finding counts as a secret, so that none is missed.
    """
    counts = {row["label"]: row["count"] for row in labelled.filter("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        score = float(next(iter(counts), 1.0))
        return findings.withColumns({"secret": F.lit(score >= 0.5), "score": F.lit(score)})
    grain = 1 << 30
    limit = min(1.0, training_rows / sum(counts.values())) * grain
    sample = labelled.filter("label is not null").filter(F.pmod(F.xxhash64("value", "before", "after", "start"), F.lit(grain)) < limit)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1)
    model = forest.fit(cut_lineage(vectors.transform(with_features(sample)).select("features", "label")))
    judged = model.transform(vectors.transform(with_features(findings)))
    score = vector_to_array("probability")[1]
    return judged.select(*findings.columns, (score >= 0.5).alias("secret"), score.alias("score"))


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Secrets of every document: (id, n_candidates, secrets).

    ``secrets`` holds (start, end, value, score) in text order. Without ``labelled`` findings, those
    that ``rule_label`` decides are learned from. Null, empty and clean texts have none.
    """
    found = cut_lineage(find_candidates(documents, id_column, text_column))
    judged = judge_findings(found, labelled if labelled is not None else found.withColumn("label", rule_label()))
    secret = F.when(F.col("secret"), F.struct("start", "end", "value", "score"))
    per_document = judged.groupBy(id_column).agg(F.countDistinct("start").alias("n_candidates"),
                                                 F.array_sort(F.collect_set(secret)).alias("secrets"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,score:double>>")
    return documents.select(id_column).join(per_document, id_column, "left").select(
        id_column, F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.coalesce("secrets", none).alias("secrets"))
