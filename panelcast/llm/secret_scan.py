"""Detect credentials in text, using a random forest to filter out false positives.

A permissive regex extracts candidates: long runs of token characters, and values assigned with `=` or `:`. The
forest scores each by its length, character class transitions, dictionary coverage, file path and surrounding words.
It is trained on labelled findings and then compiled to a SQL expression, so scanning uses only built-in functions
and never shuffles document text.

A finding has the columns `value`, `before`, `after`, `path` and `is_secret`. `scan` also returns these columns, so its
results can be reviewed and used to retrain the model.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelcast.functions.frames import with_column_evaluated_once
from panelcast.sources.workspace import materialize

SECRET_THRESHOLD = 0.5
MAX_TRAINING_FINDINGS = 100_000
REDACTED = "<SECRET>"

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    abstract access account action adapter admin api application auth base build cache change class client code common
    component config connection content context control count create current data default delete demo document dummy
    element enter error event example factory fake field file filter first format function get handler header here home
    image index info input insert instance interface internal item key last library list load local main manager message
    method model module name none null number object option output page pass path placeholder private project property
    provider public query read record redacted replace request resource response result sample secret server service
    session set source state static status store string system table test text time todo token type update user util
    value version view word write your
    """.split())

_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])(?=\S{8})"
    r"""(?:(?<=[=:] ?["']?)(?!//)[^\s"'<>,;=]{8,}+={0,2}|[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![\w"']))?)"""
)
_CONTEXT_CHARS = 48
# Patterns matched against a candidate's lowercased preceding context, surrounding context and path.
_WITHIN_TWO_WORDS_PATTERN = r"(\W{1,4}\w+)?\W{0,8}$"
_CREDENTIAL_KEYWORD_PATTERN = rf"(token|secret|passw(or)?d|pwd|key|bearer|credentials?|authorization){_WITHIN_TWO_WORDS_PATTERN}"
_DIGEST_KEYWORD_PATTERN = rf"(\b|_)(commit|sha\d*|md5|checksum|digest|hash|etag|revision|integrity|uuid|id){_WITHIN_TWO_WORDS_PATTERN}"
_ASSIGNMENT_PATTERN = r"""[=:] ?["']?$"""
_PLACEHOLDER_KEYWORD_PATTERN = r"\b(example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_SAMPLE_PATH_PATTERN = (
    r"(^|[/_.-])(tests?|docs?|examples?|fixtures?|readme|changelog|lock|sum)([/_.-]|$)"
)
_SETTINGS_PATH_PATTERN = r"(^|[/_.-])(env|config|settings|credentials|secrets?|ya?ml|ini|properties)([/_.-]|$)"


def extract_finding_features(
    finding: Column, dictionary: Sequence[str] = DICTIONARY
) -> Column:
    """Return the feature array for a struct of `value`, `before`, `after` and `path`. All fields must be non-null."""
    value = finding["value"]
    before = lower(finding["before"])
    path = lower(finding["path"])

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - length(regexp_replace(text, pattern, "")) / length(text)

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = (
        length(value),
        (regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1)
        / length(value),
        regexp_count(value, lit(r"(.)(?=\1)")) / length(value),
        *map(match_ratio, ("[0-9]+", "[A-Z]+", "[0-9a-fA-F]+", r"[^\p{L}0-9]+")),
        match_ratio(dictionary_pattern, lower(value)),
        *map(path.rlike, (_SAMPLE_PATH_PATTERN, _SETTINGS_PATH_PATTERN)),
        *map(
            before.rlike,
            (_CREDENTIAL_KEYWORD_PATTERN, _DIGEST_KEYWORD_PATTERN, _ASSIGNMENT_PATTERN),
        ),
        concat_ws(" ", before, lower(finding["after"])).rlike(
            _PLACEHOLDER_KEYWORD_PATTERN
        ),
    )
    return array(*(feature.cast("double") for feature in features))


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest, stored as one SQL expression per tree that predicts 0 or 1 from a `features` array.

    Documents require a `text` column; the `path` argument optionally names a file path column. Each row is scanned
    in full and independently. Null or empty text has no candidates, and a null path is treated as empty. Other
    columns never affect detection, regardless of their names.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY

    def scan(
        self,
        docs: DataFrame,
        path: str | None = None,
        threshold: float = SECRET_THRESHOLD,
    ) -> DataFrame:
        """Return every candidate with its `doc_id`, zero-based `start` and `end` character offsets, and model `score`.

        Duplicate rows are reported once, and null ids are preserved.
        """
        scored = self._judged(
            docs.select(
                "doc_id", xxhash64("text").alias("version"), "text", _path_column(path)
            )
        )
        zipped = arrays_zip(
            "candidates", "scores", transform("gaps", length).alias("gaps")
        )
        findings = scored.select("doc_id", "version", posexplode(zipped)).filter(
            col("col.scores").isNotNull()
        )
        findings = findings.select(
            "doc_id", "version", "pos", "col.gaps", "col.candidates.*", "col.scores"
        ).distinct()
        doc_window = Window.partitionBy("doc_id", "version", "path").orderBy("pos")
        end = F.sum(col("gaps") + length("value")).over(doc_window)
        return findings.select(
            "doc_id",
            (end - length("value")).alias("start"),
            end.alias("end"),
            *("value", "before", "after", "path"),
            col("scores").alias("score"),
            (col("scores") >= threshold).alias("is_secret"),
        )

    def redact(
        self,
        docs: DataFrame,
        path: str | None = None,
        threshold: float = SECRET_THRESHOLD,
        mask: str = REDACTED,
    ) -> DataFrame:
        """Replace the secrets in `text` with `mask`, preserving all rows and all other columns."""
        temp_names = [f"_{i}" for i in range(len(docs.columns))]
        scored = self._judged(
            docs.select("*", "text", _path_column(path)).toDF(
                *temp_names, "text", "path"
            )
        )
        masked_values = zip_with(
            "candidates",
            "scores",
            lambda candidate, score: when(score >= threshold, mask).otherwise(
                candidate["value"]
            ),
        )
        text = array_join(
            zip_with(
                "gaps", masked_values, lambda gap, value: concat_ws("", gap, value)
            ),
            "",
        )
        columns = (
            text if name.lower() == "text" else temp_name
            for name, temp_name in zip(docs.columns, temp_names)
        )
        return scored.select(*columns).toDF(*docs.columns)

    def _judged(self, docs: DataFrame) -> DataFrame:
        """Given `text` and `path`, add the `candidates`, their `scores`, and the text around them as `gaps`."""
        docs = with_column_evaluated_once(
            docs, "values", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
        )
        gaps = when(size("values") > 0, split("text", _CANDIDATE_PATTERN)).when(
            isnotnull("text"), array("text")
        )
        docs = with_column_evaluated_once(docs, "gaps", gaps)

        def add_context(value: Column, index: Column) -> Column:
            before = substring_index(
                right(get("gaps", index), lit(_CONTEXT_CHARS)), "\n", -1
            )
            after = substring_index(
                left(get("gaps", index + 1), lit(_CONTEXT_CHARS)), "\n", 1
            )
            # A long identifier, such as a variable name, is both a candidate and context for the next candidate.
            prev_value = when(
                get("gaps", index).rlike(r"^[^\w\n]{0,8}\z"), get("values", index - 1)
            )
            before = right(concat_ws("", prev_value, before), lit(_CONTEXT_CHARS))
            return struct(
                value.alias("value"),
                before.alias("before"),
                after.alias("after"),
                "path",
            )

        docs = with_column_evaluated_once(
            docs, "candidates", transform("values", add_context)
        )
        docs = docs.withColumn(
            "inputs",
            transform(
                "candidates", lambda c: extract_finding_features(c, self.dictionary)
            ),
        )
        scores_sql = f"transform(inputs, features -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        return with_column_evaluated_once(docs, "scores", expr(scores_sql))


def _path_column(name: str | None) -> Column:
    return coalesce(col(name).cast("string") if name else lit(None), lit("")).alias(
        "path"
    )


def train_secret_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretScanner:
    """Train the random forest on at most `max_findings` labelled findings, sampled deterministically by hash.

    Findings without a value or label are dropped, other nulls become empty strings, and duplicates are removed. If
    no findings remain, false positives cannot be ruled out, so the scanner classifies every candidate as a secret.
    """
    fields = (
        coalesce(name, lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    )
    labelled = findings.select(
        struct(*fields).alias("finding"), col("is_secret").cast("double").alias("label")
    )
    labelled = labelled.filter(
        (col("finding.value") != "") & col("label").isin(0, 1)
    ).distinct()
    sample = labelled.orderBy(xxhash64("finding", "label")).limit(max_findings)
    features = array_to_vector(extract_finding_features(col("finding"), dictionary))
    sample = materialize(sample.select(features.alias("features"), "label"))
    if sample.isEmpty():
        return SecretScanner(("1",), tuple(dictionary))
    # A node becomes a leaf if none of its sampled features gives a useful split, so use a large feature subset.
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.7", seed=0
    )
    model = classifier.fit(sample)
    trees = (
        _tree_to_sql(map(str.strip, tree.toDebugString.splitlines()[1:]))
        for tree in model.trees
    )
    return SecretScanner(tuple(trees), tuple(dictionary))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a decision tree's `toDebugString` lines, which list its nodes in pre-order, into nested SQL `if`s."""
    line = next(line for line in lines if not line.startswith("Else"))
    if line.startswith("Predict"):
        return str(round(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    return f"if(features[{feature}] <= {threshold}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"
