"""Finds personal data in texts: exact patterns, and further spans that boosted trees pick from loose candidates.

Everything runs as column expressions. The patterns find e-mail and IP addresses, card numbers that pass their check
digit, and international phone numbers. Loose patterns then propose spans that look like national phone or identity
numbers or like disguised addresses. Boosted trees judge each by its format and the words before it; they are trained
on labelled examples and turned into a CASE expression. The threshold is the lowest score from which on nearly all
held-out examples are personal data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Per kind: a quick test, the pattern, and the test that a match must pass. A match starts where a run of its first
#: characters starts or where the last match ended, which finds the same matches without trying every character.
PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9]){12}",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        lambda value: _check_digit_fits(_digits(value)),
    ),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
}

#: Per kind: a quick test and a loose pattern for candidates.
CANDIDATES = {
    "email": (
        r"(?i)[(\[ ]at[)\] ]",
        r"(?i)(?<![\w.])[\w.+-]{2,64} ?(?:\(at\)|\[at\]| at ) ?[\w-]{2,64}(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[a-z]{2,12}){1,3}(?!\w)",
    ),
    "phone": (
        r"[0-9](?:[ ().-]{0,2}[0-9]){6}",
        r"(?<![\w+.,/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![\w/-]|[.,][0-9])",
    ),
}

#: Characters before a candidate that count as its context.
CONTEXT = 24

#: Yes-or-no and numeric features of a candidate's value and of the text before it.
FEATURES = {
    "digits": lambda value, before: F.length(_digits(value)),
    "groups": lambda value, before: F.size(F.split(value, r"[^0-9]+")),
    "first_group": lambda value, before: F.length(F.regexp_extract(value, r"[0-9]+", 0)),
    "last_group": lambda value, before: F.length(F.regexp_extract(value, r"[0-9]+$", 0)),
    "brackets": lambda value, before: value.contains("(").cast("int"),
    "spaces": lambda value, before: value.contains(" ").cast("int"),
    "dots": lambda value, before: value.contains(".").cast("int"),
    "date": lambda value, before: value.rlike(r"^(?:(?:19|20)[0-9]{2}[-. ][01]?[0-9][-. ][0-3]?[0-9]|[0-3]?[0-9][-. ][0-3]?[0-9][-. ](?:19|20)[0-9]{2})").cast("int"),
    "marked_at": lambda value, before: value.rlike(r"(?i)[(\[]at[)\]]").cast("int"),
    "spelt_dot": lambda value, before: value.rlike(r"(?i)dot").cast("int"),
    "contact_before": lambda value, before: before.rlike(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|contact|e-?mail|write|reach)\b").cast("int"),
    "identity_before": lambda value, before: before.rlike(r"(?i)\b(?:ssn|social security|passport|tax id|licen[cs]e no)\b").cast("int"),
    "number_before": lambda value, before: before.rlike(r"(?i)\b(?:order|invoice|isbn|version|serial|item|page|ref|code|total|part)\b").cast("int"),
}

#: Labelled examples to train and to calibrate on; a fixed number, whatever the input.
EXAMPLES = 6000
#: Share of personal data among held-out examples above the threshold.
PRECISION = 0.99
TREES, DEPTH = 12, 4

#: Made-up examples: (personal, formats with # for a digit, words before).
_EXAMPLES = (
    (1, ("(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0## #### ####"), ("phone ", "call me: ", "tel. ", "mobile ", "fax ")),
    (1, ("(###) ###-####", "(0##) ### ####"), ("at home ", "and then ", "office, ")),
    (1, ("###-##-####", "### ## ####"), ("ssn ", "social security ", "tax id ")),
    (1, ("jo.li##(at)mail#.example.com", "ana## [at] post dot example dot org", "kim#(at)example(dot)net"), ("", "write to ", "e-mail: ", "and ")),
    (0, ("####-##-##", "##.##.####", "20## ## ##"), ("on ", "since ", "the ", "call on ")),
    (0, ("#######", "########", "##########", "### ### ###", "####-####", "###-###-####"), ("order ", "invoice ", "serial ", "part ", "ref ")),
    (0, ("978-#-##-######-#", "97########-#"), ("isbn ", "code ", "the ")),
    (0, ("#######", "#########", "## ## ## ##", "###.###.###", "# ### ###", "####.####", "### ### ####"), ("", "and ", "about ", "of the ", "total ")),
    (0, ("look at home.then", "arrive at noon. we", "aim at example. it"), ("", "we ", "they ")),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    """Luhn's test for 13 to 19 digits: every second digit from the right counts double, less 9 if above 9."""
    values = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda digit: digit != ""),
        lambda digit, place: digit.cast("int") * (1 + place % 2) - F.when((place % 2 == 1) & (digit > "4"), 9).otherwise(0),
    )
    return F.length(digits).between(13, 19) & (F.aggregate(values, F.lit(0), lambda total, value: total + value.cast("int")) % 10 == 0)


def _running_totals(lengths: Column) -> Column:
    """For each element the sum of those before it; sums of blocks of 64 keep long arrays quick."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda so_far, length: so_far + length)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / 64).cast("int")), lambda block: total(F.slice(lengths, block * 64 + 1, 64)))
    return F.transform(
        lengths,
        lambda length, place: total(F.slice(blocks, 1, (place / 64).cast("int")))
        + total(F.slice(lengths, (place / 64).cast("int") * 64 + 1, place % 64)),
    )


def _with_matches(rows: DataFrame, name: str, quick: str, pattern: str) -> DataFrame:
    """Adds an array of the matches in _text: start, end, value and the characters before it."""
    some = F.col("_text").rlike(quick)
    rows = rows.withColumn(f"{name}_values", F.when(some, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumn(f"{name}_gaps", F.when(F.size(f"{name}_values") > 0, F.split("_text", pattern, -1)).otherwise(F.array().cast("array<string>")))
    lengths = F.zip_with(f"{name}_values", F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_values")), lambda value, gap: F.length(value) + F.length(gap))
    rows = rows.withColumn(f"{name}_lengths", lengths).withColumn(f"{name}_before", _running_totals(F.col(f"{name}_lengths")))
    gap = lambda place: F.get(F.col(f"{name}_gaps"), place)
    start = lambda place: F.get(F.col(f"{name}_before"), place) + F.length(gap(place))
    found = F.transform(
        f"{name}_values",
        lambda value, place: F.struct(
            start(place).alias("start"),
            (start(place) + F.length(value)).alias("end"),
            value.alias("value"),
            F.right(gap(place), F.lit(CONTEXT)).alias("before"),
        ),
    )
    return rows.withColumn(name, found).drop(*(f"{name}_{part}" for part in ("values", "gaps", "lengths", "before")))


def examples(spark: SparkSession) -> DataFrame:
    """The labelled examples: value, before and label, each with digits and words by chance."""
    formats = [(label, form, before) for label, forms, befores in _EXAMPLES for form in forms for before in befores]
    table = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(form).alias("form"), F.lit(before).alias("before")) for label, form, before in formats))
    digits = F.translate(F.sha2(F.col("id").cast("string"), 256), "abcdef", "135792")
    value = F.array_join(
        F.transform(F.split("chosen.form", ""), lambda char, place: F.when(char == "#", F.substr(F.col("digits"), place + 1, F.lit(1))).otherwise(char)), ""
    )
    chosen = F.get(table, F.pmod(F.xxhash64("id"), F.lit(len(formats))).cast("int"))
    return (
        spark.range(EXAMPLES, numPartitions=1)
        .select("id", chosen.alias("chosen"), digits.alias("digits"))
        .select("id", value.alias("value"), "chosen.before", "chosen.label")
    )


def _tree(node: object, features: dict[str, Column]) -> Column:
    """A fitted decision tree as nested CASE expressions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    value = list(features.values())[split.featureIndex()]
    return F.when(value <= F.lit(float(split.threshold())), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class Judge:
    """Boosted trees as a column expression, with the threshold from which on a candidate counts."""

    def __init__(self, spark: SparkSession) -> None:
        rows = examples(spark).select("id", "label", *(feature(F.col("value"), F.col("before")).cast("double").alias(name) for name, feature in FEATURES.items()))
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).cache()
        held_out = F.col("id") % 3 == 0
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows.where(~held_out))
        self.trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
        scores = rows.where(held_out).select("label", self.score({name: F.col(name) for name in FEATURES}).alias("score"))
        above = Window.orderBy(F.desc("score"))
        precise = scores.withColumn("precision", F.avg("label").over(above)).where(F.col("precision") >= PRECISION)
        self.threshold = precise.agg(F.min("score")).first()[0]
        rows.unpersist()

    def score(self, features: dict[str, Column]) -> Column:
        """The sum of the trees' votes for a candidate."""
        return reduce(Column.__add__, (F.lit(float(weight)) * _tree(root, features) for weight, root in self.trees))

    def accepts(self, value: Column, before: Column) -> Column:
        """Whether a candidate with this value and context is personal data."""
        if self.threshold is None:
            return F.lit(False)
        features = F.struct(*(feature(value, before).cast("double").alias(name) for name, feature in FEATURES.items()))
        scored = F.transform(F.array(features), lambda one: self.score({name: one[name] for name in FEATURES}))
        return F.get(scored, F.lit(0)) >= self.threshold


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _typed(kind: str, found: Column) -> Column:
    return F.transform(found, lambda span: F.struct(F.lit(KINDS.index(kind)).alias("no"), span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def _passing(kind: str, fits: Callable[[Column], Column]) -> Column:
    return F.filter(kind, lambda span: fits(span["value"]))


def find(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts per kind, base spans and all spans, as arrays of (no, start, end, kind).

    Places count code points from 0, the end excluded. Spans are in order of kind and start. Candidates that overlap
    an exact match give way to it. A null or empty text has no spans; repeated rows are each searched. The text stays
    as column text; other columns are left out.
    """
    judge = Judge(docs.sparkSession)
    rows = docs.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    for kind, (quick, pattern, fits) in PATTERNS.items():
        rows = _with_matches(rows, kind, quick, pattern).withColumn(kind, _passing(kind, fits))
    for kind, (quick, pattern) in CANDIDATES.items():
        rows = _with_matches(rows, f"more_{kind}", quick, pattern)
    rows = rows.withColumn("base", F.concat(*(_typed(kind, F.col(kind)) for kind in PATTERNS)))
    free = lambda span: ~F.exists("base", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
    more = [
        _typed(kind, F.filter(f"more_{kind}", lambda span: free(span) & judge.accepts(span["value"], span["before"])))
        for kind in CANDIDATES
    ]
    return rows.withColumn("more", F.concat(*more)).select(
        F.col("_id").alias(id),
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.col("base").alias("base_spans"),
        F.array_sort(F.concat("base", "more")).alias("spans"),
        F.col("_text").alias("text"),
    )


def redacted(found: DataFrame) -> Column:
    """The text of a result of find with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform("spans", lambda span: F.struct(span["start"], span["end"], span["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda so_far, span: F.when(
        span["start"] >= so_far["at"],
        F.struct(
            F.concat(so_far["text"], F.substr(found["text"], so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("["), span["kind"], F.lit("]")).alias("text"),
            span["end"].alias("at"),
        ),
    ).otherwise(F.struct(so_far["text"].alias("text"), F.greatest(so_far["at"], span["end"]).alias("at")))
    return F.aggregate(ordered, start, step, lambda end: F.concat(end["text"], F.substr(found["text"], end["at"] + 1, F.length(found["text"]))))
