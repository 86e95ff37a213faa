"""PII detection and redaction using regular expressions and context patterns bootstrapped from the corpus.

Emails, IP addresses, card numbers and phone numbers in standard formats are the seeds. Their surrounding words
define context patterns such as "`call` two words before", which form a bipartite graph with the candidate
identifiers they occur next to. Confidence is propagated iteratively over this graph: patterns are scored by the
fraction of their values that are known identifiers, and values are scored by their patterns. For example, if
"call me on +49 ..." occurs often enough, the number in "call me on 030 1234567" is also detected.

Only built-in Spark functions are used. Span detection shuffles the extracted mentions, never the full texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts, join_documents, deduplicate_by_key
from cartcast.operators.joins import lookup
from cartcast.session import materialize

# Standard formats. Lookbehinds and possessive quantifiers keep matching linear and avoid deep recursion on long runs.
SEED_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(SEED_FORMS)

# Candidate identifiers: nonstandard or obfuscated email addresses, hex groups, long numbers and alphanumeric codes.
_NAME = r"[\p{L}0-9._+-]++"
_HOST = r"[\p{L}0-9-]++"
_DOT = r" ?[\[(]dot[\])] ?| dot "
CANDIDATE_FORMS = (
    rf"{_NAME}(?:(?: ?[\[(]at[\])] ?|@| @ ){_HOST}(?:(?:{_DOT}|\.){_HOST})*+| at {_HOST}(?:(?:{_DOT}){_HOST})++)",
    r"\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,}+",
    r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){5,31}+(?!\p{L})",
    r"(?=[\p{L}_-]*+[0-9])(?=[\p{L}0-9_-]{6})[\p{L}0-9_-]++",
)
CANDIDATE = "candidate"
CANDIDATE_FORM = rf"(?<![\p{{L}}0-9._+-])(?:{'|'.join(CANDIDATE_FORMS)})"

CUE_SLOTS = (-3, -2, -1, 1)
CUE_CHARS = 80
PATTERN_KEY = ["slot", "cue"]


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting context patterns.

    A pattern needs `min_instances` distinct known identifiers of one kind and a score of at least `min_confidence`.
    At least `min_cue_share` of its cue word's occurrences must be next to an identifier-like string, which excludes
    stop words such as "the".
    """

    iterations: int = 3
    min_instances: int = 3
    min_confidence: float = 0.6
    min_cue_share: float = 0.02


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return PII spans: `doc_id`, `kind`, `start`, `end`, `byte_start`, `byte_end`, `standard` and `confidence`.

    Offsets are zero-based and end-exclusive, in both code points and UTF-8 bytes. `standard` spans are the leftmost
    matches of each regex in `SEED_FORMS` that pass validation; those of different kinds may overlap. The remaining
    spans cover all mentions of discovered identifiers and never overlap another span. `seeds` optionally supplies
    additional known identifiers (`value`, `kind`), including new kinds.

    Null and empty texts have no spans, and long texts are not truncated. Input rows are selected by
    `document_texts`; empty input returns no rows. Confidence ties go to the kind that sorts last alphabetically.
    """
    texts = document_texts(docs)
    mentions = materialize(_extract_mentions(texts))
    standard = mentions.filter(F.col("kind") != CANDIDATE).withColumn(
        "confidence", F.lit(1.0)
    )
    known_pii = standard.select("value", "kind", "confidence")
    if seeds is not None:
        known_pii = known_pii.union(
            seeds.select("value", "kind").dropna().withColumn("confidence", F.lit(1.0))
        )
    known_pii = _bootstrap_from_seeds(
        _pattern_graph(mentions, texts, settings), known_pii, settings
    )
    discovered = lookup(
        mentions.filter(F.col("kind") == CANDIDATE).drop("kind"), known_pii, ["value"]
    )
    spans = standard.withColumn("standard", F.lit(True)).unionByName(
        discovered.withColumn("standard", F.lit(False))
    )
    return spans.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "byte_start",
        "byte_end",
        "standard",
        "confidence",
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_key` to `docs` and replace each span in `text` with its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged and use the placeholder of the earliest span, with ties going to the longest. Null
    text stays null, and other columns are unchanged.
    """
    span = F.struct("byte_start", -F.col("byte_end"), "byte_end", "kind")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    text = F.col("row.text")
    doc_spans = F.col("spans")
    # Wrap the bytes in a single-element array so the text is cast once rather than once per span.
    redacted = F.transform(
        F.array(text.cast("binary")),
        lambda text_bytes: _replace_spans(text_bytes, doc_spans),
    )[0]
    row = F.col("row").withField(
        "text", F.when(doc_spans.isNull(), text).otherwise(redacted)
    )
    return (
        join_documents(deduplicate_by_key(docs), spans_by_doc, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _replace_spans(text_bytes: Column, spans: Column) -> Column:
    """Replace byte spans with placeholders.

    With starts and ends sorted independently, all text outside the spans lies between an end and the next start.
    """

    def render_segment(prev_end: Column, span: Column) -> Column:
        length = F.coalesce(span.byte_start, F.length(text_bytes)) - prev_end
        gap = F.substring(
            text_bytes, (prev_end + 1).cast("int"), length.cast("int")
        ).cast("string")
        return F.when(
            length >= 0,
            F.concat_ws("", gap, F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))),
        )

    ends = F.array_prepend(F.sort_array(spans.byte_end), F.lit(0).cast("long"))
    return F.array_join(F.zip_with(ends, spans, render_segment), "")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid standard matches and the candidates that do not overlap them, with offsets and `cues`."""
    regexes = SEED_FORMS | {CANDIDATE: CANDIDATE_FORM}
    matches = texts.select(
        "doc_id",
        F.inline(
            F.concat(
                *[_extract_matches(kind, regex) for kind, regex in regexes.items()]
            )
        ),
    )
    before = _cue_words(F.right("before", F.lit(CUE_CHARS)))
    after = _cue_words(F.left("after", F.lit(CUE_CHARS)))
    segments = matches.select(
        "doc_id",
        "kind",
        "index",
        "value",
        (F.length("before") + F.length("value")).alias("chars"),
        (F.octet_length("before") + F.octet_length("value")).alias("bytes"),
        F.array(
            *[
                F.try_element_at(before if slot < 0 else after, F.lit(slot))
                for slot in CUE_SLOTS
            ]
        ).alias("cues"),
    )
    running_window = Window.partitionBy("doc_id", "kind").orderBy("index")
    with_offsets = (
        segments.repartition("doc_id")
        .withColumns(
            {
                "end": F.sum("chars").over(running_window),
                "byte_end": F.sum("bytes").over(running_window),
            }
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("byte_start", F.col("byte_end") - F.octet_length("value"))
        .filter(_is_valid(F.col("kind"), F.col("value")))
    )
    is_standard = F.col("kind") != CANDIDATE
    doc_window = Window.partitionBy("doc_id")
    last_end = F.max(F.when(is_standard, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_standard, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return (
        with_offsets.withColumn("kept", is_standard | ~overlaps)
        .filter("kept")
        .drop("kept", "index", "chars", "bytes")
    )


def _extract_matches(kind: str, regex: str) -> Column:
    """Extract all matches of `regex` in `text`, each with the text separating it from the previous and next match."""
    text = F.col("text")
    gaps = F.split(text, regex)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(regex), 0).alias("value"),
        gaps.alias("before"),
        F.slice(gaps, 2, F.length(text)).alias("after"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part.value.isNotNull()),
        lambda part, index: part.withField("kind", F.lit(kind)).withField(
            "index", index
        ),
    )
    return F.when(
        text.contains("@") if kind == "email" else text.rlike(regex), matches
    ).otherwise(F.array())


def _cue_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (index % 2 + 1),
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def _pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build an edge from each informative pattern to each distinct co-occurring `value`, with its `instances` count."""
    slots = F.map_from_arrays(F.lit(list(CUE_SLOTS)), "cues")
    edges = (
        mentions.select("value", F.explode(slots).alias(*PATTERN_KEY))
        .dropna()
        .groupBy(*PATTERN_KEY, "value")
        .count()
    )
    words = texts.select(F.explode(_cue_words(F.col("text"))).alias("cue"))
    patterns = (
        edges.groupBy(PATTERN_KEY)
        .agg(F.count("*").alias("instances"), F.sum("count").alias("mentions"))
        .filter(F.col("instances") >= settings.min_instances)
        .join(words.groupBy("cue").agg(F.count("*").alias("uses")), "cue")
        .filter(F.col("mentions") >= settings.min_cue_share * F.col("uses"))
    )
    return materialize(
        lookup(
            edges.drop("count"),
            materialize(patterns.select(*PATTERN_KEY, "instances")),
            PATTERN_KEY,
        )
    )


def _bootstrap_from_seeds(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Propagate labels from the seeds and return the `kind` and `confidence` of every seed or discovered `value`."""
    known_pii = materialize(_likeliest_kind(seeds, ["value"]))
    for _ in range(settings.iterations):
        pattern_scores = (
            lookup(graph, known_pii, ["value"])
            .groupBy(*PATTERN_KEY, "kind")
            .agg(
                F.count("*").alias("support"),
                (F.sum("confidence") / (F.max("instances") + 1)).alias("confidence"),
            )
            .filter(
                (F.col("support") >= settings.min_instances)
                & (F.col("confidence") >= settings.min_confidence)
            )
        )
        accepted_patterns = materialize(_likeliest_kind(pattern_scores, PATTERN_KEY))
        noisy_or = 1 - F.product(1 - F.col("confidence"))
        discovered = (
            lookup(graph, accepted_patterns, PATTERN_KEY)
            .groupBy("value", "kind")
            .agg(noisy_or.alias("confidence"))
        )
        known_pii, previous_pii = (
            materialize(_likeliest_kind(known_pii.unionByName(discovered), ["value"])),
            known_pii,
        )
        if known_pii.count() == previous_pii.count():
            break
    return known_pii


def _likeliest_kind(scores: DataFrame, keys: list[str]) -> DataFrame:
    # Round so that floating-point summation order does not affect tie-breaking.
    best = F.max(F.struct(F.round("confidence", 9).alias("confidence"), "kind"))
    return scores.groupBy(keys).agg(best.alias("best")).select(*keys, "best.*")
