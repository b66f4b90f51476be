"""Detect personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans. Three families of labeling functions vote on each candidate: regular
expressions and checksums, gazetteers, and preceding context. Their accuracies are estimated from their agreement, and a
classifier trained on the resulting labels makes the final prediction (see ``weak_supervision``). Well-formed email
addresses, IP addresses, card numbers and international phone numbers are *base* spans, which are always reported
regardless of the prediction.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    mask_spans,
    stored,
    text_or_empty,
    join_findings,
)
from pitwall.llm.expressions import bind_once, matches, array_or_empty
from pitwall.llm.weak_supervision import (
    fit_label_models,
    hashed_features,
    predict_candidate_probability,
    train_classifier,
)

CONTEXT_CHARS = 32

# Default gazetteers: common first names, words in place and company names, street types, role-based mailboxes, and
# personal email providers.
DEFAULT_GAZETTEERS = {
    "first_name": """alice ana andrea anna antonio barbara carlos carmen catherine charles claire daniel david elena
        elizabeth emily emma francisco hans isabel jacques james javier jean jennifer jessica john jose josé joseph juan
        julia karen klaus laura linda lucia luis manuel maria maría marie mary michael michel monika nicolas patricia
        paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""",
    "place_or_firm": """airport avenue bank bay bridge church city club college company corp county group hotel inc
        island lake ltd mount new north park river road saint san school south states station street united
        university""",
    "street_type": """allee avenida avenue boulevard calle court drive lane place plaza road rue square straße street
        way weg""",
    "role_mailbox": "admin contact info noreply office postmaster sales support webmaster",
    "mail_provider": "aol gmail gmx hotmail icloud orange outlook proton yahoo",
}

# Context words indicating that the following number or name identifies a thing rather than a person.
NON_PII_CUES = "build chapter invoice isbn model order part published release released section serial sku version"

FIRST_WORD = r"(\p{L}++)"
LAST_WORD = r" (\p{L}++)\z"


def build_default_gazetteers(spark: SparkSession) -> DataFrame:
    """Return the built-in word lists as a ``gazetteer, entry`` DataFrame, which can be extended with larger lists."""
    word_lists = [
        F.struct(
            F.lit(name).alias("gazetteer"),
            F.split(F.lit(entries), r"\s+").alias("entries"),
        )
        for name, entries in DEFAULT_GAZETTEERS.items()
    ]
    rows = spark.range(1, numPartitions=1).select(F.inline(F.array(*word_lists)))
    return rows.select("gazetteer", F.explode("entries").alias("entry"))


def _any_word_pattern(words: str) -> str:
    return rf"(?iU)\b(?:{'|'.join(words.split())})\b"


def _count_digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(match: Column) -> Column:
    return _count_digits(match).between(8, 15)


def _is_card_number(match: Column, min_digits: int = 13) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, term: acc + term
    )
    return _count_digits(match).between(min_digits, 19) & (checksum % 10 == 0)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = F.regexp_extract_all(
        F.regexp_replace(match, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


class GazetteerLookup(NamedTuple):
    """A case-insensitive lookup that emits ``vote`` if the capture group of regex ``word`` is in ``gazetteer``."""

    gazetteer: str
    word: str
    vote: int


@dataclass(frozen=True)
class PiiType:
    """A PII type: its candidate pattern and the rules used by the labeling functions.

    ``pattern`` is applied only to texts that contain ``hint`` and, if ``numeric`` is set, a digit. ``base`` identifies
    matches that are always reported, and ``check`` is a checksum or range validation. ``layout`` and ``listed`` are
    patterns that vote for a match, ``harmless`` votes against it, and ``cues`` are words that typically precede one.
    """

    name: str
    pattern: str
    cues: str
    hint: str = ""
    numeric: bool = True
    base: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    harmless: str | None = None
    lookups: tuple[GazetteerLookup, ...] = ()


PHONE_CUES = (
    "call cell fax handy mobile móvil phone portable tel telefon teléfono téléphone"
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail reach write",
        hint="@",
        numeric=False,
        base=F.isnotnull,
        lookups=(
            GazetteerLookup("mail_provider", "@([^.]++)", 1),
            GazetteerLookup("role_mailbox", "^([^@]++)", -1),
        ),
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client from host ip login",
        base=_is_ipv4_address,
        check=_is_ipv4_address,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        cues="amex card carte credit karte kreditkarte mastercard tarjeta visa",
        base=lambda match: _is_card_number(match, min_digits=16),
        check=_is_card_number,
        layout=r"^(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d([ -]?)\d{6}\2\d{5})$",
        listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=PHONE_CUES,
        hint="+",
        base=_is_phone_number,
        check=_is_phone_number,
        listed=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)[ (-]",
    ),
    PiiType(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?!\w|[ .-][0-9])",
        cues=PHONE_CUES,
        layout=r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$",
        harmless=r"^\(?(?:800|0800|888)\D",
    ),
    PiiType(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="insurance security social ssn taxpayer",
        hint="-",
        layout=r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    ),
    PiiType(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues="account compte cuenta iban konto transfer",
        check=_is_iban,
        layout=r"(?:\d ?){10}",
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiType(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PiiType(
        "street_address",
        r"(?<![\w.+-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address adresse deliver dirección habite live lives ship vive wohnt",
        lookups=(
            GazetteerLookup("street_type", FIRST_WORD, 1),
            GazetteerLookup("street_type", LAST_WORD, 1),
        ),
    ),
    PiiType(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="dear dr frau herr madame monsieur mr mrs ms name regards señor señora sincerely",
        numeric=False,
        lookups=(
            GazetteerLookup("first_name", FIRST_WORD, 1),
            GazetteerLookup("place_or_firm", FIRST_WORD, -1),
            GazetteerLookup("place_or_firm", LAST_WORD, -1),
        ),
    ),
)

PII_TYPE_NAMES = [pii_type.name for pii_type in PII_TYPES]
BASE_PII_TYPE_NAMES = [pii_type.name for pii_type in PII_TYPES if pii_type.base]


def _matches_prefix_or_gazetteer(prefix_pattern: str | None, vote: int) -> Column:
    return (
        F.col("match").rlike(prefix_pattern)
        if prefix_pattern
        else F.array_contains("listings", vote)
    )


# Each labeling function's vote and its condition for a given PII type. It abstains on types it has no rule for.
LABELING_FUNCTIONS: dict[str, tuple[int, Callable[[PiiType], Column | None]]] = {
    "regex_valid": (
        1,
        lambda pii_type: (pii_type.base or pii_type.check)
        and F.col("base") | F.col("passed"),
    ),
    "regex_invalid": (-1, lambda pii_type: pii_type.check and ~F.col("passed")),
    "regex_layout": (
        1,
        lambda pii_type: pii_type.layout and F.col("match").rlike(pii_type.layout),
    ),
    "gazetteer_listed": (
        1,
        lambda pii_type: _matches_prefix_or_gazetteer(pii_type.listed, 1),
    ),
    "gazetteer_harmless": (
        -1,
        lambda pii_type: _matches_prefix_or_gazetteer(pii_type.harmless, -1),
    ),
    "context_personal": (
        1,
        lambda pii_type: F.col("before").rlike(_any_word_pattern(pii_type.cues)),
    ),
    "context_impersonal": (
        -1,
        lambda pii_type: F.col("before").rlike(_any_word_pattern(NON_PII_CUES)),
    ),
}

# A real number fails its checksum only through a typo, so this does not need to be learned from the votes.
VETO_INDICES = [list(LABELING_FUNCTIONS).index("regex_invalid")]


def _dispatch_by_pii_type(predicate: Callable[[PiiType], Column | None]) -> Column:
    cases = [
        F.when(F.col("kind") == pii_type.name, condition)
        for pii_type in PII_TYPES
        if (condition := predicate(pii_type)) is not None
    ]
    return F.coalesce(*cases, F.lit(False))


def _with_gazetteer_votes(spans: DataFrame, gazetteers: DataFrame) -> DataFrame:
    """Add ``listings``, the votes from each candidate's lookups. Gazetteers are joined, so they can be of any size."""
    gazetteer_keys = gazetteers.select(
        F.xxhash64("gazetteer", F.lower("entry"))
    ).distinct()
    spans = spans.withColumn("listings", F.array().cast("array<int>"))
    for lookup_index in range(max(len(pii_type.lookups) for pii_type in PII_TYPES)):
        cases = [
            F.when(
                F.col("kind") == pii_type.name,
                F.struct(key.alias("key"), F.lit(vote).alias("vote")),
            )
            for pii_type in PII_TYPES
            for gazetteer, word_pattern, vote in pii_type.lookups[
                lookup_index : lookup_index + 1
            ]
            for key in [
                F.xxhash64(
                    F.lit(gazetteer),
                    F.lower(F.regexp_extract("match", word_pattern, 1)),
                )
            ]
        ]
        with_lookup = spans.withColumn("asked", F.coalesce(*cases))
        joined = with_lookup.join(
            gazetteer_keys.toDF("found"), F.col("asked.key") == F.col("found"), "left"
        )
        vote = F.when(F.isnotnull("found"), F.col("asked.vote")).otherwise(0)
        spans = joined.withColumn("listings", F.array_append("listings", vote)).drop(
            "asked", "found"
        )
    return spans


def label_candidates(docs: DataFrame, gazetteers: DataFrame) -> DataFrame:
    """Return one row per candidate span with its ``votes``, in ``LABELING_FUNCTIONS`` order, and hashed ``features``.

    The output contains offsets and hashes, but no raw PII.
    """
    text = text_or_empty()

    def extract_candidates(pii_type: PiiType, has_digit: Column) -> Column:
        spans = matches(text, pii_type.pattern, CONTEXT_CHARS)
        passes_prefilter = (has_digit | F.lit(not pii_type.numeric)) & text.contains(
            pii_type.hint
        )
        return array_or_empty(
            passes_prefilter,
            F.transform(
                spans, lambda span: span.withField("kind", F.lit(pii_type.name))
            ),
        )

    candidates = bind_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(extract_candidates(pii_type, has_digit) for pii_type in PII_TYPES)
        ),
    )
    validation_cols = {
        "base": _dispatch_by_pii_type(
            lambda pii_type: pii_type.base and pii_type.base(F.col("match"))
        ),
        "passed": _dispatch_by_pii_type(
            lambda pii_type: pii_type.check and pii_type.check(F.col("match"))
        ),
    }
    spans = _with_gazetteer_votes(
        select_with_document_key(docs, F.inline(candidates)), gazetteers
    ).withColumns(validation_cols)
    votes = F.array(
        *(
            F.when(_dispatch_by_pii_type(predicate), vote).otherwise(0)
            for vote, predicate in LABELING_FUNCTIONS.values()
        )
    )
    features = hashed_features(
        F.col("kind"),
        bias=F.lit(""),
        shape=F.regexp_replace(F.regexp_replace("match", r"\p{L}+", "a"), "[0-9]", "0"),
        head=F.lower(F.regexp_extract("match", r"\p{L}+|[0-9]", 0)),
        previous=F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*\z", 1)),
        following=F.lower(F.regexp_extract("after", r"\p{L}+", 0)),
    )
    return spans.select(
        *DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        "base",
        votes.alias("votes"),
        features.alias("features"),
    )


def find_pii_spans(
    docs: DataFrame,
    min_probability: float = 0.5,
    max_training_rows: int = 50_000,
    gazetteers: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document containing PII, with ``personal`` spans of ``kind, start, end, base, probability``.

    Offsets are in code points. Spans are sorted by type, in ``PII_TYPES`` order, then by start, and spans of different
    types may overlap. Labeling function accuracies are estimated from all candidates; only the classifier is trained on
    a sample, limited by ``max_training_rows``. ``gazetteers`` overrides :func:`build_default_gazetteers` and must use
    the same columns and gazetteer names.
    """
    gazetteers = (
        build_default_gazetteers(docs.sparkSession)
        if gazetteers is None
        else gazetteers
    )
    candidates = stored(label_candidates(docs, gazetteers), "personal-candidates")
    weights = train_classifier(
        candidates, fit_label_models(candidates, VETO_INDICES), max_training_rows
    )
    accepted = candidates.withColumn(
        "probability", predict_candidate_probability(weights)
    )
    accepted = accepted.filter(F.col("base") | (F.col("probability") > min_probability))
    rank = F.array_position(F.lit(PII_TYPE_NAMES), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct(rank, "kind", "start", "end", "base", "probability"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return stored(
        accepted.groupBy(*DOCUMENT_KEY).agg(spans.alias("personal")), "personal-spans"
    )


def with_personal_data(
    docs: DataFrame,
    min_probability: float = 0.5,
    max_training_rows: int = 50_000,
    gazetteers: DataFrame | None = None,
) -> DataFrame:
    """Add a ``personal`` column with the spans found by :func:`find_pii_spans`.

    Null and empty texts have no spans, and long texts are searched in full. The ``min_probability`` threshold is
    exclusive. Duplicate rows each contribute votes and get the same result, and a null id is treated like any other id.
    An existing ``personal`` column is overwritten, and other columns pass through. Empty input produces empty output.
    """
    annotated = join_findings(
        docs, find_pii_spans(docs, min_probability, max_training_rows, gazetteers)
    )
    return annotated.withColumn("personal", F.coalesce("personal", F.array()))


def redact_personal_data(
    docs: DataFrame,
    mask: str = "[PERSONAL]",
    min_probability: float = 0.5,
    gazetteers: DataFrame | None = None,
) -> DataFrame:
    """Replace the PII in each row with ``mask``. Only ``text`` and ``n_chars`` are modified."""
    return mask_spans(
        docs,
        find_pii_spans(docs, min_probability, gazetteers=gazetteers),
        "personal",
        mask,
    )
