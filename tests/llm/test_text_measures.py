"""Languages, quality, subwords and personal data of single texts."""

import os
import re
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import language, personal_data, quality_model, quality_rules, subwords
from tests.llm.texts import PRIVATE, SCHEMA, documents


def test_languages_are_told_apart(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_model(docs.filter("doc_id % 2 = 0"))
    assert model.languages == ["de", "en"]
    found = language.identify_language(docs, model).collect()
    assert len(found) == len(rows)
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 2 and r["lang"]]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held_out]) > 0.95
    for row in found:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] == "und") == (not has_letter)
        assert 0 <= row["lang_score"] <= 1


def test_nothing_learnt_is_undetermined(spark):
    docs = spark.createDataFrame(documents(5), SCHEMA)
    model = language.train_language_model(docs.filter("false"))
    found = language.identify_language(docs, model).select("lang_pred").distinct().collect()
    assert [r[0] for r in found] == ["und"]


def test_forward_pass_sums_all_segmentations():
    from shelfwise.llm.vocabulary import Vocabulary
    vocabulary = Vocabulary()
    ids = {vocabulary.pieces[i]: i for i in vocabulary.ordinary}
    log_p = np.random.default_rng(1).normal(-5, 1, (len(vocabulary.lengths), 2))

    @cache
    def total(word):
        if not word:
            return np.ones(2)
        last = total(word[:-1]) * np.exp(log_p[-1])
        for n in range(1, len(word) + 1):
            if word[-n:] in ids:
                last = last + total(word[:-n]) * np.exp(log_p[ids[word[-n:]]])
        return last

    words = ["▁the", "▁thinking", "ß", "▁x☃y"]
    lattice = vocabulary.lattice(words)
    found = language.forward(lattice, log_p)[lattice.last]
    np.testing.assert_allclose(found, [np.log(total(word)) for word in words])


def test_subwords_have_the_best_sum_and_decode(spark):
    codec = subwords.SubwordCodec()
    vocabulary = codec.vocabulary
    ids = {vocabulary.pieces[i]: i for i in vocabulary.ordinary}
    for text in ["a", "  two  spaces ", "the thing, and\nthe rest: 42", "thththth" * 20, "日本 x"]:
        escaped = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(escaped) + 1):
            best.append(max([best[end - 1] + codec.scores[-1]] + [
                best[at] + codec.scores[ids[escaped[at:end]]]
                for at in range(max(0, end - 16), end) if escaped[at:end] in ids]))
        found = codec.encode([text])[0].tolist()
        raw = set(vocabulary.bytes.values())
        unknown = sum(character not in ids for character in escaped)
        total = sum(codec.scores[i] for i in found if i not in raw) + unknown * codec.scores[-1]
        assert abs(total - best[-1]) < 1e-6
        assert codec.decode(np.array(found)) == text
    rows = documents()
    found = subwords.encode_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all(r["lossless"] for r in found)
    assert all(r["n_pieces"] == len(r["piece_ids"]) for r in found)
    assert all((r["n_pieces"] == 0) == (not r["text"]) for r in found)


def test_no_more_pieces_than_merging_gives():
    folder = os.environ["TOKENIZER_DIR"]
    merging = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = [row[1] for row in documents() if row[1]]
    ours = [len(ids) for ids in subwords.SubwordCodec(folder).encode(texts)]
    assert sum(ours) <= sum(map(len, merging.encode(texts, num_threads=1)))


def test_words_can_be_cut_between_letters_and_marks():
    mixed = re.compile(f"[{subwords.LATIN}][{subwords.MARKS}]|[{subwords.MARKS}][{subwords.LATIN}]|[^▁]▁")
    vocabulary = subwords.SubwordCodec().vocabulary
    assert not [vocabulary.pieces[i] for i in vocabulary.ordinary if mixed.search(vocabulary.pieces[i])]


def quality_figures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    starts = {}
    for i in range(len(found) - 4):
        starts.setdefault(tuple(found[i:i + 5]), []).append(i)
    covered = {i + k for of in starts.values() if len(of) > 1 for i in of for k in range(5)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_figures_and_rules(spark):
    rows = documents() + [(900, "a b c d e f a b c d e x y a b c d e f", None, None, None)]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        figures = quality_figures(row["text"])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == figures
        assert row["base_failed"] == (figures[0] < 10 or 100 * figures[4] > 20 * figures[0])
        assert row["kept"] == (row["failed_rule"] is None) and not (row["kept"] and row["base_failed"])


def test_rule_order_does_not_change_the_verdict(spark):
    docs = quality_rules.measure_texts(spark.createDataFrame(documents(), SCHEMA))
    rules = quality_rules.default_rules()
    verdicts = [sorted((str(r["text"]), r["failed_rule"] is None) for r in
                       quality_rules.apply_rules(docs, order).collect()) for order in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]


def test_quality_is_learnt_without_bad_examples(spark):
    rows = documents(2400)
    # Every fourth text is shouted and full of marks: made up to be recognisably bad.
    docs = [(i, (text or "").upper().replace(" ", "!! ") if i % 4 == 0 else text)
            for i, (_, text, *_) in enumerate(rows[:2400])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = table.filter("doc_id % 3 <> 1")
    model = quality_model.train_quality_model(known.filter("doc_id % 4 <> 0"), known)
    assert 0.6 < model.prior < 0.9
    found = quality_model.score_quality(table, model).filter("doc_id % 3 = 1").collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in found]) > 0.95
    odd = quality_model.score_quality(spark.createDataFrame(rows[2400:], SCHEMA), model).collect()
    assert len(odd) == len(rows) - 2400 and all(0 <= r["quality_score"] <= 1 for r in odd)


def test_quality_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame(documents(3), SCHEMA)
    model = quality_model.train_quality_model(docs.filter("false"), docs)
    assert model is None
    assert {r["quality_score"] for r in quality_model.score_quality(docs, model).collect()} == {0.5}


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub(r"\D", "", v)) <= 19
             and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15)}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def test_personal_data_spans(spark):
    # Made-up details in awkward surroundings.
    texts = [row[1] for row in documents()] + [
        "é☃ a@b.c-d@e.f x_@y.z.@q.r a@b a@b.com_x@y.zz", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
        "4111-1111-1111-1111 4111 1111 1111 1112 5 6", "+12345678 +1 ++49 (30) 1234-567.", "7" * 20_000,
        "my amex card 378282246310005 and 378282246310005", PRIVATE + PRIVATE, "a.b" * 9000 + "@x.yy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = [(m.start(), m.end(), kind) for kind, (pattern, valid) in BASE.items()
                    for m in re.finditer(pattern, row["text"] or "") if valid(m[0])]
        assert [(s["start"], s["end"], s["kind"]) for s in row["personal_data"] if s["certain"]] == expected
    by_text = {r["text"]: r["personal_data"] for r in found}
    assert [s["kind"] for s in by_text[PRIVATE]] == ["email", "ip", "card", "phone", "iban"]
    assert len(by_text["my amex card 378282246310005 and 378282246310005"]) == 2


def test_account_numbers_in_groups(spark):
    # Made-up accounts, the usual examples of their countries; the last has a wrong digit.
    texts = {"IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
             "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "[IBAN] BIC CAIXESBB",
             "NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32, 12 EUR": "[IBAN] [IBAN], 12 EUR",
             "REF AB12 DE89370400440532013000 2027": "REF AB12 [IBAN] 2027",
             "DE88 3704 0044 0532 0130 00": "DE88 3704 0044 0532 0130 00"}
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    redacted = personal_data.redact(found.text, found.personal_data)
    assert dict(found.select("text", redacted).collect()) == texts


def test_redaction(spark):
    docs = spark.createDataFrame([(PRIVATE,), ("clean text",), (None,), ("x 10.0.0.7",)], "text string")
    found = personal_data.find_personal_data(docs)
    texts = [r[0] for r in found.select(personal_data.redact(found.text, found.personal_data)).collect()]
    assert texts == ["write to [EMAIL] or call [PHONE], card [CARD], from [IP], iban [IBAN]",
                     "clean text", None, "x [IP]"]


def test_tokenizer_folder_is_configured():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
