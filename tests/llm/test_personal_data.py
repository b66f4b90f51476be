"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np

from pitwall.llm.personal_data import (
    DEFAULT_GAZETTEERS,
    redact_personal_data,
    build_default_gazetteers,
    with_personal_data,
)
from pitwall.llm.queries import personal_data_scan
from pitwall.llm.weak_supervision import fit_label_model, collect_training_sample
from tests.llm.support import collect_by_id, create_documents_df, generate_text
from tests.support import values

FIRST_NAMES = DEFAULT_GAZETTEERS["first_name"]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "x@y.z",
        "1.",
        "0025.",
        "256",
        "9",
        " ",
        "-",
        "+1",
        "(",
        "555",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "0000", "1.2.3.4"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "99999999999.1.1.1",
        "4111 1111 1111 1111 1111 1",
    ]
    texts += ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(personal_data_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans_per_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        ]
        expected_spans = [span for spans in spans_per_kind for span in spans]
        assert results[doc_id][1:6] == (
            *map(len, spans_per_kind),
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in results[doc_id].spans.split(",") if span in expected_spans
        ] == expected_spans


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 400_000 + " @",
        "7" * 400_000,
        "a@b" + ".c" * 100_000,
        "é me@example.com " * 20_000,
    ]
    results = collect_by_id(with_personal_data(create_documents_df(spark, texts)))
    assert [len(results[n].personal) for n in range(4)] == [0, 0, 1, 20_000]
    assert results[3].personal[-1].end == len(texts[3]) - 1


def test_label_model_recovers_vote_rates_without_labels():
    rng = np.random.default_rng(0)
    rates_if_true = np.array([0.9, 0.7, 0.5, 0.6, 0.05])
    rates_if_false = np.array([0.02, 0.1, 0.45, 0.55, 0.5])
    labels = rng.random(50_000) < 0.3
    votes = (
        rng.random((len(labels), 5))
        < np.where(labels[:, None], rates_if_true, rates_if_false)
    ) * np.array([1, 1, 1, 1, -1])
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.share, *model.on_true, *model.on_false],
        [0.3, *rates_if_true, *rates_if_false],
        atol=0.04,
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == labels)
        > np.mean((votes.sum(axis=1) > 0) == labels) + 0.2
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    candidates_df = spark.range(6000).selectExpr(
        "'ip' AS kind", "array(1, 0) AS votes", "array(int(id / 2)) AS features"
    )
    sample = collect_training_sample(candidates_df, 100)
    assert len(sample) == 100 and sample == collect_training_sample(
        candidates_df.repartition(7), 100
    )
    assert (
        sorted(row["count"] for row in collect_training_sample(candidates_df, 3000))
        == [2] * 3000
    )


def test_classifier_is_accurate_without_ground_truth_labels(spark):
    rng = random.Random(0)

    def generate_word():
        return generate_text(rng.random(), 1).rstrip(".").capitalize()

    def generate_mention(is_personal):
        if is_personal:
            first_name = (
                rng.choice(FIRST_NAMES.split()).capitalize()
                if rng.random() < 0.8
                else generate_word()
            )
            return f"{rng.choice(['dear', 'regards', 'mrs', 'then'])} {first_name} {generate_word()} {rng.choice(['said', 'wrote'])}"
        return f"{rng.choice(['near', 'at', 'model'])} {generate_word()} {rng.choice([generate_word(), 'Park', 'Bank'])} {generate_word().lower()}"

    labels = [rng.random() < 0.4 for _ in range(1500)]
    texts = [
        f"{generate_text(n, 8)} {generate_mention(is_personal)} {generate_text(-n, 8)}"
        for n, is_personal in enumerate(labels)
    ]
    results = collect_by_id(with_personal_data(create_documents_df(spark, texts)))
    assert (
        np.mean(
            [
                bool(results[n].personal)
                for n, is_personal in enumerate(labels)
                if is_personal
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                bool(results[n].personal)
                for n, is_personal in enumerate(labels)
                if not is_personal
            ]
        )
        < 0.02
    )
    names_without_cue = {
        n: m[1].lower()
        for n, text in enumerate(texts)
        if (m := re.search(r"then (\w+)", text))
    }
    ids_without_votes = [
        n
        for n, first_name in names_without_cue.items()
        if first_name not in FIRST_NAMES.split()
    ]
    assert np.mean([bool(results[n].personal) for n in ids_without_votes]) > 0.5


def test_redacts_each_kind_of_personal_data(spark):
    pii_by_template = {
        "mail {}": "kim@example.com",
        "from {}": "203.0.113.7",
        "paid by card {} today": "3400 001234 56781",
        "call {} now": "(202) 555-0100",
        "my ssn is {}.": "123-45-6789",
        "IBAN {} please": "DE43 1234 5678 9012 3456 78",
        "born {} in": "1990-01-31",
        "lives at {} now": "12 Example Street",
        "Dear {},": "Maria Example",
    }
    non_pii_texts = [
        "version 300.1.2.3",
        "released 2020-01-31",
        "in New York",
        "isbn 9780000000002",
        generate_text(0, 300),
    ]
    non_pii_texts += [
        "paid by card 4000 1234 5678 9011 today",
        "IBAN DE00 1234 5678 9012 3456 78 please",
    ]
    texts = [template.format(value) for template, value in pii_by_template.items()]
    redacted_df = redact_personal_data(
        create_documents_df(spark, texts + non_pii_texts)
    )
    expected = [
        template.format("[PERSONAL]") for template in pii_by_template
    ] + non_pii_texts
    assert values(redacted_df, "doc_id", "text") == list(enumerate(expected))


def test_candidates_with_invalid_checksums_are_not_flagged(spark):
    rng = random.Random(0)

    def generate_card_number(prefix, length, is_valid):
        payload = prefix + "".join(
            rng.choices("0123456789", k=length - len(prefix) - 1)
        )
        return rng.choice(
            [
                payload + check_digit
                for check_digit in "0123456789"
                if is_card((payload + check_digit).zfill(16)) == is_valid
            ]
        )

    def generate_mentions(is_valid):
        account = "".join(rng.choices("0123456789", k=18))
        check_digits = 98 - int(f"{account}131400") % 97 - (not is_valid)
        yield " ".join(re.findall("....", generate_card_number("4", 16, is_valid)))
        yield generate_card_number("37", 15, is_valid)
        yield f"DE{check_digits:02d}{account}"
        yield f"203.0.113.{rng.randrange(256) + 256 * (not is_valid)}"

    cases = [
        (mention, is_valid)
        for is_valid in [True] * 40 + [False] * 120
        for mention in generate_mentions(is_valid)
    ]
    cues = ["card", "account", "from", "see", "see"]
    texts = [
        f"{generate_text(n, 8)} {rng.choice(cues)} {mention} {generate_text(-n, 8)}"
        for n, (mention, _) in enumerate(cases)
    ]
    results = collect_by_id(with_personal_data(create_documents_df(spark, texts)))
    flagged_labels = [
        is_valid for n, (_, is_valid) in enumerate(cases) if results[n].personal
    ]
    assert np.mean(flagged_labels) > 0.99 and sum(flagged_labels) > 0.95 * 160


def test_accepts_large_custom_gazetteer(spark):
    names_df = spark.range(200_000).selectExpr(
        "'first_name'", "'X' || translate(id, '0123456789', 'abcdefghij')"
    )
    texts = [f"then X{suffix} Kalo left" for suffix in ["bcdef", "jjjjj", "b"]]
    texts += ["near Yb Kalo", "at Xab Mi", "on Ra To"]
    annotated_df = with_personal_data(
        create_documents_df(spark, texts),
        gazetteers=build_default_gazetteers(spark).union(names_df),
    )
    assert [kinds for _, kinds in values(annotated_df, "doc_id", "personal.kind")] == [
        ["person"]
    ] * 3 + [[]] * 3
