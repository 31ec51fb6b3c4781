"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

from sigmatide.llm import decontamination
from sigmatide.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to the market and {1} walks {3} {5} more. When {0} has sold {4} baskets, {6} gives {2} of them"
    " to {1}. How many baskets does {0} keep?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "Tobin", 12, 3, 40, "miles", "she")
SHORT_QUESTION = "name the longest river on earth"
PRICE_TEMPLATE = "{0} buys {1} pens at {2} each and pays the bill in cash."
ARITHMETIC_QUESTION = "Solve 12 + 7 * 3 - 44 / 2 for the total"


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_finds_verbatim_and_reparameterised_questions(spark):
    inconsistent_question = (
        "Ada walks 5 km to the market and Ben walks 6 hours more. When Cy has sold 7 baskets, he gives 8 of them"
        " to Dee. How many baskets does Eve keep?"
    )
    expected_by_passage = {
        ORIGINAL_QUESTION: (0, True),
        ORIGINAL_QUESTION.upper().replace(",", " ,\n"): (0, True),
        " ".join(ORIGINAL_QUESTION.split()[5:18]): (0, True),
        QUESTION_TEMPLATE.format(
            "Jean Luc", "Ines", "seven", "1,250", 9.5, "km", "he"
        ): (0, False),
        f"“{SHORT_QUESTION.title()}!”": (1, True),
        inconsistent_question: None,
        " ".join(ORIGINAL_QUESTION.split()[5:17]): None,
        "name the longest river on": None,
        "Yes.": None,
        "Who wrote Middlemarch?": (6, True),
        "Who wrote Emma?": None,
        "photosynthesis": (7, True),
        PRICE_TEMPLATE.format("Ada", 9, "7 euros"): (8, False),
        QUESTION_TEMPLATE.format("ada", "ben", 5, 6, 7, "km", "he").lower(): (0, False),
        "Solve 1+2*9-8 / 4 for the total": (9, False),
        "Solve 1 + 2 + 9 + 8 + 4 for the total": None,
        "Solve 5 for the total": None,
    }
    texts = [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, 30)}"
        for i, passage in enumerate(expected_by_passage)
    ]
    texts += [f"{generate_text(i, 9)}, yes" for i in range(20)]
    extra_items = [
        "Who wrote Middlemarch?",
        "Photosynthesis",
        PRICE_TEMPLATE.format("Mara", 4, "$3"),
        ARITHMETIC_QUESTION,
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            ORIGINAL_QUESTION,
            SHORT_QUESTION,
            "Yes.",
            None,
            "",
            ORIGINAL_QUESTION,
            *extra_items,
        ],
    )
    leaks_df = find_leaks(documents(spark, texts), with_edge_cases(benchmark_df))
    actual = {
        doc_id: (row.item_id, row.verbatim)
        for doc_id, row in collect_by_id(leaks_df).items()
    }
    assert actual == {
        doc_id: leak for doc_id, leak in enumerate(expected_by_passage.values()) if leak
    }


def test_edge_cases_are_not_flagged_and_long_texts_are_fully_scanned(spark):
    question_halves = ["name the longest", "river on earth"]
    texts = [
        *EDGE_CASE_TEXTS,
        *question_halves,
        f"{generate_text(0, 300_000)} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION} {SHORT_QUESTION}",
    ]
    rows = flag_contaminated(
        with_edge_cases(documents(spark, texts)),
        make_benchmark_df(spark, [ORIGINAL_QUESTION, SHORT_QUESTION]),
    ).collect()
    assert [row[1:] for row in sorted(rows)] == [(False, 0, 0.0)] * (len(texts) - 1) + [
        (True, 2, 1.0)
    ]


def test_finds_frequent_passage_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SHARD", 7)
    texts = [
        f"{generate_text(i, 20)} {ORIGINAL_QUESTION * (i % 3 == 0)}" for i in range(150)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, [SHORT_QUESTION, ORIGINAL_QUESTION]),
    )
    assert sorted(leaks_df.collect()) == [
        (doc_id, 1, 1.0, True) for doc_id in range(0, 150, 3)
    ]


def test_shared_instruction_produces_no_leaks_or_candidate_matches(spark, monkeypatch):
    match_counts = []
    original_leaks = decontamination._leaks
    monkeypatch.setattr(
        decontamination,
        "_leaks",
        lambda matches_df, by: match_counts.append(matches_df.count())
        or original_leaks(matches_df, by),
    )
    instruction = "read the following question with great care and then give the one answer that fits it best"
    items = [f"{instruction} {generate_text(seed, 14)}" for seed in range(10_000)]
    texts = [f"{instruction} please"] * 50 + [
        items[7],
        items[8].removeprefix(instruction),
    ]
    leaks = sorted(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items)).collect()
    )
    assert [row[:2] for row in leaks] == [(50, 7), (51, 8)] and leaks[0].coverage == 1
    assert match_counts[0] < 50


SLOT_BY_WORD = dict.fromkeys(["Ann", "Bo", "Cy", "Di"], "name") | dict.fromkeys(
    "12345", "number"
)
WORDS = "red cat sat big dog ran".split()


def reference_coverage(item: list[str], text: list[str], slot_by_word: dict) -> float:
    """Return the fraction of the item covered by consistent windows over all alignments, or 0 if below threshold."""
    width, covered = min(8, len(item)), set()
    for shift in range(-len(item), len(text)):
        pairs = {
            i: (item_token, text[i + shift])
            for i, item_token in enumerate(item)
            if 0 <= i + shift < len(text)
        }
        equal_positions = {
            i
            for i, pair in pairs.items()
            if len({slot_by_word.get(token, token) for token in pair}) == 1
        }
        windows = (set(range(start, start + width)) for start in equal_positions)
        matched = set().union(
            *(
                w
                for w in windows
                if w <= equal_positions
                and sum(item[i] not in slot_by_word for i in w) >= 2
            )
        )
        slots = [pairs[i] for i in matched if item[i] in slot_by_word]
        conflicts = len(set(slots)) - min(
            (len(set(side)) for side in zip(*slots)), default=0
        )
        covered |= matched if 5 * conflicts <= len(slots) else set()
    return len(covered) / len(item) * (len(covered) >= min(13, 0.8 * len(item)))


def test_leaks_match_brute_force_alignment(spark):
    rng = random.Random(0)

    def generate_sentence(n_pairs: int) -> list[str]:
        return [
            token
            for _ in range(n_pairs)
            for token in (rng.choice([*SLOT_BY_WORD, *WORDS]), rng.choice(WORDS))
        ]

    def perturb_item(item: list[str]) -> list[str]:
        substitutions = dict(
            zip(
                SLOT_BY_WORD,
                rng.choice([list(SLOT_BY_WORD), ["Bo", "Cy", "Di", "Ann", *"34512"]]),
            )
        )
        noise_rate = rng.choice([0, 0.05, 0.3])
        slot_values = {
            token: [other for other in SLOT_BY_WORD if SLOT_BY_WORD[other] == slot]
            for token, slot in SLOT_BY_WORD.items()
        }
        perturbed = [
            (
                rng.choice(slot_values[t])
                if t in SLOT_BY_WORD and rng.random() < noise_rate
                else substitutions.get(t, t)
            )
            for t in item
        ]
        split_index = 2 * rng.randrange(len(item))
        return (
            generate_sentence(3)
            + perturbed[:split_index]
            + generate_sentence(1)
            + perturbed[split_index:]
            + generate_sentence(3)
        )

    items = [generate_sentence(n_pairs) for n_pairs in (3, 4, 5, 7, 9, 12, 16, 20)]
    texts = [perturb_item(item) for item in items for _ in range(15)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            verbatim_coverage = reference_coverage(item, text, {})
            template_coverage = reference_coverage(item, text, SLOT_BY_WORD)
            expected += [
                (
                    doc_id,
                    item_id,
                    max(verbatim_coverage, template_coverage),
                    verbatim_coverage > 0,
                )
            ] * (verbatim_coverage + template_coverage > 0)
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert sorted(leaks_df.collect()) == expected and 40 < len(expected) < 110


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, [ORIGINAL_QUESTION]), make_benchmark_df(spark, [])
    ).collect() == [(0, False, 0, 0.0)]
    assert flag_contaminated(
        documents(spark, []), make_benchmark_df(spark, [ORIGINAL_QUESTION])
    ).isEmpty()
