"""Small made-up documents, odd ones among them, for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing and tion er ha th on re ed".split(),
             "de": "sch ein ung ich der keit be ver pf ge".split()}
# Invented contact details and numbers; the card numbers pass the Luhn check by design.
PRIVATE = ("write to anna.b+x@mail.example.com or call +1 (555) 010-9999, card "
           "4111 1111 1111 1111, from 10.0.0.7, iban GB82WEST12345698765432")


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def documents(n=120, seed=3):
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        kind, text = i % 10, words(rng, lang, rng.randint(20, 200))
        if kind == 7 and texts:
            text, lang = texts[-1][0].split(" "), texts[-1][1]
            text[len(text) // 2] = "changed"
        elif kind == 8 and texts:
            text, lang = texts[-2][0].split(" "), texts[-2][1]
        for at in range(9, len(text), 10):
            text[at] += "\n"
        texts.append((" ".join(text), lang))
    rows = [(i, text, lang, "web", len(text)) for i, (text, lang) in enumerate(texts)]
    common = "A line that several documents hold\n"
    rows += [(n + i, common + "Own  line number %d of them\n\n\tx" % i + common.upper(), "en", None, None)
             for i in range(4)]
    odd = [None, "", " \n\t ", "123 456", "one", "same same " * 40, PRIVATE, "x" * 30_000,
           " ".join(words(rng, "en", 6000)), "日本語 ☃ İstanbul<|endoftext|> a\x1cb  c", "##$$ " * 20]
    rows += [(n + 10 + i, text, None, None, None) for i, text in enumerate(odd)]
    return rows + [rows[1], (None, "no id here, only text\n" + common, None, None, None),
                   (None, None, None, None, None)]
