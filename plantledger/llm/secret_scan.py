"""Detect credentials and distinguish live secrets from examples using ownership counts.

Regex patterns extract candidates, whose hashes are then counted across the corpus by distinct
repository and owner. A value shared by unrelated owners was likely copied from documentation, while
a high-entropy value with a single owner is likely live. Only built-in Spark functions are used, and
candidates are only ever shuffled or stored as SHA-256 hashes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from plantledger.llm.tasks import store, materialize_and_clean_up, sanitize_text
from plantledger.operators.joins import lookup


@dataclass(frozen=True)
class SecretKind:
    """A regex that captures a secret in group ``group``, which must end where the match ends.

    Base kinds are always reported. Other kinds are reported only when classified as live, or also
    when weak if ``is_certain`` is set, meaning the syntax alone identifies a credential.
    """

    name: str
    pattern: str
    group: int
    min_length: int
    is_base: bool
    is_certain: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_URL_PASSWORD_PATTERN = r"://[^\s:/@]++:([^\s/@]++)(?=@)"
# A long run of token characters containing uppercase letters, lowercase letters and digits.
_OPAQUE_TOKEN_PATTERN = r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?[A-Z])(?=[\w+-]*?[a-z])(?=[\w+-]*?\d[A-Za-z])[\w+-]++"

SECRET_KINDS = (
    SecretKind("assign", _ASSIGNMENT_PATTERN, 2, 6, is_base=True),
    SecretKind("access", "AKIA[A-Z0-9]{16,}", 0, 20, is_base=True),
    SecretKind("hex", "[0-9a-f]{24,}", 0, 24, is_base=True),
    SecretKind("url", _URL_PASSWORD_PATTERN, 1, 1, is_base=False, is_certain=True),
    SecretKind("opaque", _OPAQUE_TOKEN_PATTERN, 0, 24, is_base=False),
)
BASE_KINDS = [kind.name for kind in SECRET_KINDS if kind.is_base]
_HIGH_CONFIDENCE_KINDS = [kind.name for kind in SECRET_KINDS if kind.is_certain]

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|passw(or)?d|your[_-]|x{4}"
    r"|^(pass|pwd?|%s|\*+|\$?\{+[a-z_]*\}+|<[a-z_]+>)$"
)
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for classifying a value as ``example``, ``live`` or ``weak``.

    A value is an example if it matches the placeholder pattern, has at least ``example_owners``
    owners, or has multiple owners and at least ``example_repositories`` repositories. Otherwise it
    is live if its total character entropy is at least ``live_bits``, and weak if not.
    """

    example_owners: int = 3
    example_repositories: int = 10
    live_bits: float = 32.0

    def verdict(self) -> Column:
        owners = col("owners")
        repositories = col("repositories")
        is_widely_forked = (owners > 1) & (repositories >= self.example_repositories)
        is_example = (
            col("is_placeholder") | (owners >= self.example_owners) | is_widely_forked
        )
        is_high_entropy = col("bits") >= self.live_bits
        return (
            when(is_example, "example").when(is_high_entropy, "live").otherwise("weak")
        )


def _select_with_document_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *extra_cols)


def _matches(kind_order: int, kind: SecretKind) -> Column:
    """Return each match with the text consumed since the previous match, or null if none match."""
    pattern = lit(kind.pattern)
    matches = regexp_extract_all("text", pattern, 0)
    segments = zip_with(
        split("text", pattern), matches, lambda gap, match: concat(gap, match)
    )
    values = regexp_extract_all("text", pattern, kind.group)
    match_structs = arrays_zip(segments.alias("stretch"), values.alias("value")).alias(
        "found"
    )
    kind_fields = (
        lit(kind_order).alias("kind_order"),
        lit(kind.min_length).alias("min_length"),
    )
    return when(regexp_like("text", pattern), struct(*kind_fields, match_structs))


def _entropy_bits(value: Column) -> Column:
    def add_char_entropy(acc: Column, char: Column) -> Column:
        count = length(value) - length(replace(value, char))
        return acc + count * log2(length(value) / count)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_char_entropy)


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match, with its value hashed and the lengths needed to compute offsets."""
    matches_by_kind = array(*(_matches(i, kind) for i, kind in enumerate(SECRET_KINDS)))
    value = col("match.value")
    segment = col("match.stretch")
    source_cols = [*_DOCUMENT_KEYS, "repository", "owner"]
    return (
        texts.select(*source_cols, inline(matches_by_kind))
        .select(
            *source_cols,
            "kind_order",
            "min_length",
            posexplode("found").alias("number", "match"),
        )
        .filter(value.isNotNull())
        .select(
            *source_cols,
            "kind_order",
            "number",
            length(segment).alias("advance"),
            octet_length(segment).alias("byte_advance"),
            length(value).alias("length"),
            octet_length(value).alias("byte_length"),
            (length(value) >= col("min_length")).alias("is_candidate"),
            sha2(value, 256).alias("secret_sha256"),
            _entropy_bits(value).alias("bits"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )
    )


def _build_findings(texts: DataFrame, rules: OwnershipRules) -> DataFrame:
    matches = store(_extract_matches(texts))
    # Aggregate in stages to avoid skew: a single value may appear in a third of all documents.
    ownership_counts = (
        matches.filter("is_candidate")
        .select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )

    kind_window = Window.partitionBy(*_DOCUMENT_KEYS, "kind_order").orderBy("number")
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    is_base = col("kind").isin(BASE_KINDS)
    candidates = (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn(
            "kind", get(lit([kind.name for kind in SECRET_KINDS]), col("kind_order"))
        )
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("byte_end", F.sum("byte_advance").over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("byte_start", col("byte_end") - col("byte_length"))
        .filter("is_candidate")
        .withColumn(
            "base_end", F.max(when(is_base, col("end")).otherwise(0)).over(doc_window)
        )
    )
    is_weak_credential = (col("verdict") == "weak") & col("kind").isin(
        _HIGH_CONFIDENCE_KINDS
    )
    is_credential = (col("verdict") == "live") | is_weak_credential
    is_extra_finding = is_credential & (col("end") > col("base_end"))
    return (
        lookup(candidates, ownership_counts, ["secret_sha256"])
        .withColumn("verdict", rules.verdict())
        .filter(is_base | is_extra_finding)
        .select(
            *_DOCUMENT_KEYS,
            *("start", "kind_order", "kind", "end", "byte_start", "byte_end"),
            *("secret_sha256", "repositories", "owners", "verdict"),
        )
    )


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return one row per secret in each distinct document.

    Each row has the secret's ``kind``, code point and byte offsets (end exclusive), hash, counts of
    ``repositories`` and ``owners``, and ``verdict``. Matches are leftmost and non-overlapping
    within a kind. A non-base finding contained in a base finding is omitted.

    Null and empty texts have no secrets. A null repository or owner counts as one distinct value.
    Duplicate rows count once, null ids are preserved and other columns are ignored.
    """
    texts = _select_with_document_keys(
        docs, sanitize_text(), repository.alias("repository"), owner.alias("owner")
    )
    return materialize_and_clean_up(lambda: _build_findings(texts, rules))


def collect_secrets_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's doc_id and ``secrets`` array, sorted by start, then SECRET_KINDS order."""
    finding_struct = struct(
        *(name for name in findings.columns if name not in _DOCUMENT_KEYS)
    )
    secrets_by_doc = findings.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list(finding_struct)).alias("secrets")
    )
    joined = lookup(
        _select_with_document_keys(docs),
        secrets_by_doc,
        _DOCUMENT_KEYS,
        nulls_match=True,
    )
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    replacement: str = "[REDACTED]",
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Replace each run of overlapping findings with ``replacement``, keeping all rows and columns.

    ``derived`` maps the names of text-derived columns to the functions that recompute them. Rows
    without findings are unchanged, including those with null text.
    """
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("byte_start", "kind_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        findings.withColumn(
            "start", zeroifnull(F.max("byte_end").over(preceding_window))
        )
        .withColumn("size", col("byte_start") - col("start"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            collect_list(when(col("size") >= 0, struct("start", "size"))).alias("gaps"),
            F.max("byte_end").alias("rest"),
        )
    )

    def redact(content: Column) -> Column:
        def slice_text(start: Column, size: Column) -> Column:
            return substring(content, (start + 1).cast("int"), size.cast("int")).cast(
                "string"
            )

        segments = transform(
            sort_array("gaps"), lambda gap: slice_text(gap["start"], gap["size"])
        )
        return array_join(
            array_append(segments, slice_text(col("rest"), length(content))),
            replacement,
        )

    # Cast to binary once, since slicing by character would rescan the text for every secret.
    redacted = transform(array(sanitize_text("row.text").cast("binary")), redact)[0]
    updated_row = col("row").withField("text", col("redacted"))
    for name, derive in (derived or {}).items():
        data_type = docs.schema[name].dataType
        updated_row = updated_row.withField(
            name, derive(col("redacted")).cast(data_type)
        )
    return (
        lookup(
            _select_with_document_keys(docs, struct("*").alias("row")),
            gaps,
            _DOCUMENT_KEYS,
            nulls_match=True,
        )
        .withColumn("redacted", when(isnotnull("gaps"), redacted))
        .select(
            when(isnull("redacted"), col("row")).otherwise(updated_row).alias("row")
        )
        .select("row.*")
    )
