"""Plain Python versions of what the operators compute, and odd rows to run both on."""

import re
from collections import Counter, defaultdict

WORD = r"[^\x20\x09-\x0D]+"

SENTENCE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old tree"
#: Made-up rows: nulls, empty and long texts, copies, ties, letters of other scripts and clashing column names.
ODD_TEXTS = [
    None, "", "   \n\t ", SENTENCE, SENTENCE, SENTENCE.upper(), SENTENCE + " today", "one", "one two three", "ÉTÉ été İstanbul ΣΑΣ",
    "a b c d e f g h " * 40, "same line here for all of us\n" * 3 + "\n\nother", "$$$ ### <|endoftext|> &&& |",
    "Released under the MIT License. See mit license, CC-BY and the GNU General Public License.",
    " ".join(f"w{k % 977}" for k in range(30_000)), "日本語 テスト 🙂 é", "x" * 5000, SENTENCE.replace("seven", "eight") + "\n" + SENTENCE,
]


def odd_documents(spark):
    rows = [(k * 3, text, [None, "en", "de"][k % 3], [None, "web", "books"][k % 3], -1, "clash") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string")


def texts_of(docs):
    return dict(docs.select("doc_id", "text").collect())


def quality_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def phrase_places(text, phrases):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for label, phrase in phrases for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def shingle_groups(texts, width, percent):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in texts}
    holders = defaultdict(list)
    for doc in sorted(sets):
        for other, shared in Counter(o for s in sets[doc] for o in holders[s]).items():
            if 100 * shared >= percent * (len(sets[doc]) + len(sets[other]) - shared):
                low, high = sorted((group[doc], group[other]))
                group = {k: low if v == high else v for k, v in group.items()}
        for s in sets[doc]:
            holders[s].append(doc)
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}
