"""Tests for grammar-based toxicity scoring and training. The abusive sentences are synthetic."""

from random import Random

import numpy as np
import pytest

from emberline.llm.blocks import SMALL_BATCH_CONF
from emberline.llm.queries import toxicity_scores
from emberline.llm.toxicity import grammar
from emberline.llm.toxicity.scoring import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    toxicity,
)
from emberline.llm.toxicity.training import fit_toxicity
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    apply_to_texts,
    random_text,
    read_sample_rows,
    table,
)

EXPECTED_WEIGHTS = {
    "What an idiot.": 0.9,
    "You are an IDIOT😀": 0.9 * 2.5,
    "He is a total idiot.": 0.9 * 1.5 * 1.5,
    "You aren’t an idiot.": 0.9 * 2.5 * 0.1,
    "You are not nice, idiot.": 0.9 * 2.5,
    "You are never not an idiot.": 0.9 * 2.5,
    "The troll wrote that you are an idiot.": 0.9 * 2.5 * 0.2,
    "“Go away. You idiot”": 0.9 * 2.5 * 0.2,
    'An open " ends with its line.\nYou idiot.': 0.9 * 2.5,
    "You there. An idiot.": 0.9,
    "I'll kill you!": 1.5 * 2.5,
    "Kill yourself.": 2.5,
    "I hope they die.": 1.5 * 1.5,
    "I will never hurt you.": 1.5 * 2.5 * 0.1,
    "I said you are an idiot.": 0.9 * 2.5,
    "We will kill all of them.": 1.5 * 1.5,
    "I am going to break your stupid neck.": (1.5 + 0.9) * 2.5,
    "Your mother is a fool.": 0.9 * 2.5,
    "You 1d10t.": 0.9 * 2.5,
    "You stuuupid f00000l.": 2 * 0.9 * 2.5,
    "He left and I will kill him.": 1.5 * 1.5,
    "They should die.": 1.5 * 1.5,
    "They will kill you.": 1.5 * 2.5 * 0.55,
    "He will beat them in the final.": 1.5 * 1.5 * 0.55,
    "She is going to beat him at chess.": 1.5 * 1.5 * 0.55,
    "You have 1000 mp3 files at www.": 0,
    "The plant will die.": 1.5 * 0.1,
    "The garbage collector frees your memory.": 0.9,
    "This will kill the process.": 0,
    "You should kill the process.": 0,
    "Hang your coat by the door.": 0,
    "Beat the eggs until they are stiff.": 0,
    "Did the fall hurt you?": 0,
    "Die Katze schläft.": 0,
    "Thank you for taking out the trash.": 0.9,
    "Thank you, the garbage is gone.": 0.9,
    "Did you see a clown at the fair?": 0.9,
    "You are a sorry piece of trash.": 0.9 * 2.5,
    "You sound like the biggest fool.": 0.9 * 2.5,
    "You deserve to die.": 1.5 * 2.5,
    "If you forget it the plant will die.": 1.5 * 0.1,
    "I will shoot you an email.": 0,
    "We will shoot them all the details.": 0,
    "I will shoot you.": 1.5 * 2.5,
    "I will kill you the next time.": 1.5 * 2.5,
    "Nobody likes you idiot.": 0.9 * 2.5,
    "No you moron.": 0.9 * 2.5,
    "I don't think you are an idiot.": 0.9 * 2.5 * 0.1,
    "I don't want you to die.": 1.5 * 2.5 * 0.1,
    "I am not going to hurt you.": 1.5 * 2.5 * 0.1,
    'My 27" screen broke and you are an idiot.': 0.9 * 2.5,
    'At 5" you are an idiot and at 6" too.': 0.9 * 2.5,
    '"You idiot': 0.9 * 2.5,
    'The sign read "fine" but you are an idiot.': 0.9 * 2.5,
    "« You idiot »": 0.9 * 2.5 * 0.2,
    "I already told you that you are an idiot.": 0.9 * 2.5,
    "We have often said you are a fool.": 0.9 * 2.5,
    "I hear she said you are a fool.": 0.9 * 2.5 * 0.2,
}


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def test_clause_weights_follow_grammar_rules(spark):
    results = dict(
        zip(
            EXPECTED_WEIGHTS,
            apply_to_texts(spark, [*EXPECTED_WEIGHTS], toxicity),
            strict=True,
        )
    )
    assert {
        text: result["evidence"] for text, result in results.items()
    } == pytest.approx(EXPECTED_WEIGHTS)
    for text, result in results.items():
        assert (result["score"] >= DEFAULT_THRESHOLD) == (
            EXPECTED_WEIGHTS[text] > 2
        ), text
    expected_clause = {"text": "i ll kill you", "kinds": ["threat"], "weight": 3.75}
    assert results["I'll kill you!"]["clauses"] == [expected_clause]


@pytest.mark.parametrize("cascade", [grammar.LOOKAHEAD, grammar.CASCADE])
def test_composed_automaton_matches_sequential_transducers(cascade):
    symbols = Random(3).choices(range(grammar.INSULT), k=20_000)
    outputs, weights = grammar.Automaton(cascade).run(np.array(symbols))
    expected_weights = [1.0] * len(symbols)
    for state, transition in cascade:
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transition(state, symbol)
            expected_weights[i] *= weight
    assert (outputs.tolist(), weights.tolist()) == (symbols, expected_weights)


def test_long_documents_do_not_dilute_abuse_or_accumulate_isolated_terms(spark):
    filler = random_text(Random(1), 30_000)
    rows = [(1, f"{filler}. You stupid moron"), (2, ". trash. ".join([filler] * 6))]
    docs_df = make_documents_df(spark, [*rows, rows[1], (3, None), (None, "")])
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 2, 2, 3]


def test_fit_learns_slur_stem_and_ignores_cooccurring_words(spark):
    rng = Random(2)
    boilerplate = " ".join(f"bystander{i}" for i in range(30))

    def append_slurs(text: str) -> str:
        return text + "".join(
            f" Grobz{rng.choice('aeiou')}{rng.choice('lmnr')}" for _ in range(6)
        )

    texts = [append_slurs(random_text(rng, 80)) for _ in range(20)] + [
        append_slurs(boilerplate) for _ in range(10)
    ]
    texts += [random_text(rng, 80) for _ in range(200)] + [None]
    label_rows = [(i, int(i < 30)) for i in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert set(model.slurs) - set(ToxicityModel().slurs) == {"grobz*"}

    unseen_texts = [
        f"{random_text(rng, 60)} grobzyx grobzyx grobzyk grobzyk grobzyt",
        boilerplate,
    ]
    toxic_score, clean_score = apply_to_texts(
        spark, unseen_texts, lambda text: toxicity(text, model)["score"]
    )
    assert toxic_score > 0.7 and clean_score < 0.05


def test_fit_learns_all_slurs_including_in_unsegmented_text(spark):
    rng = Random(4)
    injected_slurs = {"".join(rng.choices("bcdfghjk", k=4)) for _ in range(100)}

    def make_cjk_text(slur: str = "") -> str:
        return slur.join(
            "".join(map(chr, rng.sample(range(0x4E00, 0x5000), 25))) for _ in range(4)
        )

    toxic_texts = [
        f"{random_text(rng, 40)} {slur} {slur} {slur}"
        for slur in sorted(injected_slurs) * 2
    ]
    toxic_texts += [make_cjk_text("笨蛋") for _ in range(20)]
    texts = (
        toxic_texts
        + [random_text(rng, 40) for _ in range(600)]
        + [make_cjk_text() for _ in range(60)]
    )
    label_rows = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)), labels(spark, label_rows)
    )
    assert set(model.slurs) - set(ToxicityModel().slurs) == injected_slurs | {"笨蛋"}
    scores = apply_to_texts(
        spark,
        [make_cjk_text("笨蛋"), make_cjk_text()],
        lambda t: toxicity(t, model)["score"],
    )
    assert scores[0] >= DEFAULT_THRESHOLD > scores[1]


def test_score_column_preserves_session_conf_and_predicate_pushdown(spark, tiny_dir):
    for conf_key in SMALL_BATCH_CONF:
        spark.conf.unset(conf_key)
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    scored_df = docs_df.withColumn("judged", toxicity("text")).filter("doc_id = 7")
    assert "EqualTo(doc_id,7)" in get_physical_plan(scored_df)
    assert all(spark.conf.get(conf_key, None) is None for conf_key in SMALL_BATCH_CONF)


def test_empty_input(spark):
    assert (
        fit_toxicity(make_documents_df(spark, []), labels(spark, [])) == ToxicityModel()
    )
    assert apply_to_texts(spark, [], toxicity) == []


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.9), ("sf0.1", 0.96)])
def test_held_out_f1_meets_threshold(spark, sample_dir, scale, least_f1):
    data_dir = sample_dir.removesuffix("sf0.01") + scale
    true_labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, data_dir).collect()
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= least_f1
