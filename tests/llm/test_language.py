"""Test language identification on synthetic languages."""

import random

import pytest

from loadwright.llm.language import LanguageSettings, fit_languages, identify_languages
from loadwright.llm.samples import sampling_metadata, sample_per_label
from tests.helpers import row_multiset, create_df
from tests.llm.texts import documents

SCHEMA = "text string, lang string"
# One language uses two scripts, which a single centroid would model poorly.
SYLLABLES = [
    ("aa", "ka ki ku na ni to"),
    ("bb", "sch ung ein ber lich"),
    ("bb", "ша ни ко ве ду"),
]


def random_sentence(seed: int, syllables: str, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_sentence(n, syllables), lang)
        for n in range(40)
        for lang, syllables in SYLLABLES
    ]
    return fit_languages(
        create_df(
            spark,
            SCHEMA,
            [*rows, (None, "aa"), ("ka", None), ("123", "digits"), ("", "blank")],
        )
    )


def test_identifies_unseen_texts_case_insensitively(spark, model):
    rows = [
        (random_sentence(n, syllables).upper(), lang)
        for n in range(100, 120)
        for lang, syllables in SYLLABLES
    ]
    actual = identify_languages(create_df(spark, SCHEMA, rows), model).collect()
    assert all(
        pred.lang == lang and pred.score > 0.8 and not pred.rejected
        for _, lang, pred in actual
    )


def test_unknown_script_is_rejected_and_texts_without_letters_are_undetermined(
    spark, model
):
    mostly_bb_text = f"{random_sentence(0, SYLLABLES[0][1])} {random_sentence(0, SYLLABLES[1][1], 50_000)}"
    docs = documents(
        spark, ["ελληνικό κείμενο εδώ", "k", None, "", "12 ½ 🙂 _", "", mostly_bb_text]
    )
    unknown, one_letter, *no_letters, mixed = (
        row.text for row in identify_languages(docs, model, output="text").collect()
    )
    assert unknown.rejected and {unknown.lang, one_letter.lang} <= {"aa", "bb"}
    assert no_letters == [("und", 0, True)] * 4
    assert mixed.lang == "bb"


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained = fit_languages(
        create_df(spark, SCHEMA, []), LanguageSettings(centroids=2)
    )
    assert identify_languages(documents(spark, ["ka"]), untrained).first().language == (
        "und",
        0,
        True,
    )


def test_sampling_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    spark,
):
    rows = [(f"t{n}", "many") for n in range(3000)] + [
        (f"{n:0>40}", "big") for n in range(9)
    ]
    rows += [("same", "copies")] * 1000
    texts_df = create_df(
        spark,
        "text string, label string",
        [*rows, ("x", "rare"), ("y", None), (None, "rare")],
    )
    sample_df, repartitioned_sample_df = (
        sample_per_label(df, df.select("label", *sampling_metadata(df.text)), 10, 100)
        for df in (texts_df, texts_df.repartition(5))
    )
    assert row_multiset(sample_df) == row_multiset(repartitioned_sample_df)
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "many": 10,
        "copies": 1,
        "big": 3,
        "rare": 1,
    }
