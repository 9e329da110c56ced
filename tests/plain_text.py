"""Naive row-by-row reference implementations of the text jobs."""

import csv
import io
import math
from collections import Counter, defaultdict

import numpy as np
import regex

from tests.support import DataFolder

WORD = r"[\p{L}\p{N}_]"


def words(text):
    return regex.findall(r"\P{White_Space}+", text or "")


def is_placeholder(text):
    return len(text) == 1 or regex.sub("[^a-zA-Z0-9]", "", text).lower() in (
        "",
        "none",
        "na",
    )


def reference_repair_text(text):
    normalized = text.translate(
        str.maketrans("\u2018\u2019\u201c\u201d\u2013\u2014\u00a0", "''\"\"-- ")
    )
    printable = regex.sub(r"(?![\t\n\r])\p{Cc}", "", normalized)
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", printable)


def reference_parse_export(export):
    """Return the file status and a (verdict, raw ID, raw year, essay, year) tuple per record."""
    csv.field_size_limit(10**9)
    text = (export["csv_text"] or "").removeprefix("\ufeff")
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if not rows or not {"Applicant ID", "App Year", "Motive"} <= set(rows[0]):
        return "bad_header" if rows else "empty", []
    records = []
    for row in rows[1:]:
        fields = defaultdict(str, zip(rows[0], row))
        raw = fields["Applicant ID"], fields["App Year"], fields["Motive"]
        year = raw[1].replace(",", "").split(".")[0].strip(" ")
        checks = {
            "ragged": len(row) != len(rows[0]),
            "bad_id": not regex.fullmatch("[0-9]{1,18}", raw[0]),
            "bad_year": not regex.fullmatch("[0-9]{4}", year),
            "unanswered": not raw[2],
            "good": True,
        }
        verdict = next(name for name, applies in checks.items() if applies)
        records.append((verdict, *(field or None for field in raw), year))
    return "ok", records


def compile_whole_word_pattern(phrase, flags=0):
    return regex.compile(f"(?<!{WORD}){regex.escape(phrase)}(?!{WORD})", flags)


def leftmost_longest(patterns, text):
    matches = [
        (match.start(), -match.end(), pattern_index)
        for pattern_index, pattern in enumerate(patterns)
        for match in pattern.finditer(text, overlapped=True)
    ]
    selected = []
    for start, negative_end, pattern_index in sorted(matches):
        if not selected or start >= selected[-1][1]:
            selected.append((start, -negative_end, pattern_index))
    return selected


class ReferencePhraser:
    """Reference phrase detection pipeline that uses a data folder's language resources."""

    def __init__(self, data: DataFolder):
        def load_word_list(name):
            return {
                row["entry"]: row["lemma"]
                for row in data.rows("word_lists", list_name=name)
            }

        self.rules = sorted(tuple(row.values()) for row in data.rows("term_rules"))
        self.patterns = [
            compile_whole_word_pattern(term, regex.IGNORECASE)
            for _, term, _ in self.rules
        ]
        self.names = {
            name: compile_whole_word_pattern(name) for name in load_word_list("name")
        }
        self.lemmas = load_word_list("lemma")
        self.connectors = set(load_word_list("connector"))
        self.stop_words = {*load_word_list("stop"), *load_word_list("filler")}
        self.saved = [
            {
                tuple(row.values())[:3]
                for row in data.rows("saved_phrases", pass_no=pass_no)
            }
            for pass_no in (1, 2)
        ]

    def normalize(self, text):
        match_counts = []
        for pattern, (_, _, replacement) in zip(self.patterns, self.rules):
            text, count = pattern.subn(replacement.replace("\\", "\\\\"), text)
            match_counts.append(count)
        return text, match_counts

    def find_names(self, text):
        patterns = [pattern for name, pattern in self.names.items() if name in text]
        return [
            (start, end, text[start:end])
            for start, end, _ in leftmost_longest(patterns, text)
        ]

    def lemmatize(self, text):
        sentences = []
        for sentence in regex.split(r"(?<=[.!?])\p{White_Space}", text):
            joined = regex.sub(f"(?<={WORD})-(?={WORD})", "_", sentence)
            cleaned = regex.sub(r"[^\p{L}\p{N}_'\p{White_Space}]", "", joined)
            forms = [token.lower().removesuffix("'s") for token in words(cleaned)]
            forms = [
                f for f in forms if len(f) > 1 and not f.isdecimal() and f.strip("'_")
            ]
            lemmas = [self.lemmas.get(form) or form for form in forms]
            sentences.append([lemma for lemma in lemmas if lemma != "-PRON-"])
        return [sentence for sentence in sentences if sentence]

    def sentences(self, answer):
        text, _ = self.normalize(answer)
        for start, end, name in self.find_names(text):
            text = text[:start] + name.replace(" ", "_") + text[end:]
        return self.lemmatize(regex.sub(r"(?<!\P{White_Space})the_", "the ", text))

    def pairs(self, tokens):
        positions = [
            pos for pos, token in enumerate(tokens) if token not in self.connectors
        ]
        for first, last in zip(positions, positions[1:]):
            yield first, last, (
                tokens[first],
                " ".join(tokens[first + 1 : last]),
                tokens[last],
            )

    def learn(self, sentences, threshold=60):
        unigrams = Counter(
            t for tokens in sentences for t in tokens if t not in self.connectors
        )
        bigrams = Counter(
            pair for tokens in sentences for _, _, pair in self.pairs(tokens)
        )
        vocab_size = len(unigrams) + len(bigrams)
        scored = {
            p: (n, (n - 5) * vocab_size / (unigrams[p[0]] * unigrams[p[2]]))
            for p, n in bigrams.items()
        }
        return {pair: stats for pair, stats in scored.items() if stats[1] > threshold}

    def join(self, tokens, phrases):
        joined, cursor = [], 0
        for first, last, pair in self.pairs(tokens):
            if first >= cursor and pair in phrases:
                joined += [*tokens[cursor:first], "_".join(tokens[first : last + 1])]
                cursor = last + 1
        return joined + tokens[cursor:]

    def phrase(self, sentences, first_pass, second_pass):
        tokens = [token for sentence in sentences for token in sentence]
        terms = self.join(self.join(tokens, first_pass), second_pass)
        return " ".join(term for term in terms if term not in self.stop_words)

    def phrase_training(self, answers):
        """Return the phrased text for each entry in ``answers`` that meets the length cutoff."""
        cutoff = math.ceil(
            np.quantile([len(words(text)) for text in answers.values()], 0.0025)
        )
        docs = {
            k: self.sentences(text)
            for k, text in answers.items()
            if len(words(text)) >= cutoff
        }
        corpus = [sentence for sentences in docs.values() for sentence in sentences]
        first_pass = self.learn(corpus)
        second_pass = self.learn(
            [self.join(sentence, first_pass) for sentence in corpus]
        )
        return {
            key: self.phrase(sentences, first_pass, second_pass)
            for key, sentences in docs.items()
        }


def get_essay_sentences(data: DataFolder):
    """Return the tokenised sentences of each lemmatised essay, keyed by essay ID."""
    essays = data.rows("sentence_docs")
    return {
        row["essay_id"]: [words(line) for line in row["sentence_lines"] or []]
        for row in essays
    }


def get_raw_essays(data: DataFolder, **filters):
    """Return the non-null essays, keyed by response ID."""
    rows = data.rows("responses", **filters)
    return {
        row["response_id"]: row["resp_motive"]
        for row in rows
        if row["resp_motive"] is not None
    }
