"""Edge-case rows for every input table. All are synthetic test data, including the garbled text."""

from datetime import UTC, datetime, timedelta

NEW_YEAR = datetime(2021, 1, 1, tzinfo=UTC)

TEXTS = [
    None,
    "",
    "x",
    "\U0001f331",
    " \t\u00a0\u2003 ",
    "N/A",
    " n.o.n.e! ",
    "none of these",
    "ничего не написано",
    "\ufeffopens with a byte order mark",
    "\u201cQuoted\u201d \u2018twice\u2019 \u2013 and \u2014 dashed\u00a0\x07\x85\x0b\u2003",
    'comma, "quote", back\\slash \\n, CR\rCRLF\r\nLF\nNUL\x00 end\\',
    '  "outer blanks and quotes"  ',
    "\r\n",
    '""',
    "#not a comment\r",
    "unit\x1fseparator and zero\u200bwidth\u2028line\u3000wide",
    "low-income a-b-c a - b 𠮷-ノ x--y -z. Don't stop!Really? 42 ٣٤ 4th __ ''s it's ann's's.\nok",
    "Straße GRÜN Q&A q&a_ (sic)(sic) e.g.e.g. 5bux w/w/ lvl+lvl+ a a a a a",
    "the_Lake the_the_x The_x bathe_x the_ Port Ash Bay, Port Ash Port Ashen éPort Ash ?! x",
]
YEARS = [
    "2021",
    "2,021.0",
    " 2021 ",
    "2021.x",
    "20 21",
    "2021\n",
    "٢٠٢١",
    "",
    "FY21",
    None,
    "0000",
]
DATES = [
    "2021-02-28",
    "2021-02-30",
    "02/29/2020",
    "2/9/2020",
    " 2021-02-28",
    "0000-01-01",
    None,
]

EXPORTS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "Applicant ID,App Year,Motive",
    "Applicant ID,Motive\n1,lacks the year\n",
    '\ufeff\n"Motive",Extra,"App Year",Applicant ID\r\n\r\n"a ""b"", c\r\n\nd\\",,"2,021.0",11\r\n',
    'Applicant ID,App Year,Motive\n12,2021\n12,2021,a,b\n""\n \n,,\n12,2021,""\n12,2021,""""\n',
    "Applicant ID,App Year,Motive\npending,2021,x y\n13,FY21,x y\n1234567890123456789,2021,x y",
    "Applicant ID,App Year,Motive\n14,2021,same\n014,2021,same\n15,2021, pad \n15,2021, pad \n",
    'Applicant ID,App Year,Motive\n16,2021,N/A\n16,2022,"'
    + 'long, ""long""\n' * 20_000
    + '"\n',
]

SENTENCES = [
    None,
    [],
    [None, "", " \t"],
    ["of the", "of state of the of mind the", "x\u00a0y\nz x y z x"],
    ["x", "y z", "x x x x x", "x_y z", "X Y"],
]


def _make_responses() -> list[dict]:
    rows = [
        {
            "applicant_id": 100 + n,
            "resp_motive": text,
            "resp_remarks": TEXTS[-n],
            "data_split": split,
        }
        for split in ("training", "inference")
        for n, text in enumerate(TEXTS)
    ]
    rows += [
        {"applicant_id": 200 + n, "app_year": year} for n, year in enumerate(YEARS)
    ]
    rows += [
        {"applicant_id": 300 + n, "signed_on": date} for n, date in enumerate(DATES)
    ]
    rows += [
        {"applicant_id": None},
        {"applicant_id": 1, "submitted_at": NEW_YEAR + timedelta(days=400)},
        {"applicant_id": 1, "submitted_at": NEW_YEAR - timedelta(microseconds=1)},
        {"applicant_id": 2, "submitted_at": None},
        {"applicant_id": 2, "app_year": "2,021"},
        {
            "applicant_id": 2,
            "app_year": "2019",
            "submitted_at": NEW_YEAR - timedelta(days=500),
        },
    ]
    defaults = {"app_year": "2021", "data_split": "training", "submitted_at": NEW_YEAR}
    defaults["resp_motive"] = "An ordinary essay of several ordinary words."
    responses = [{**defaults, **row, "response_id": n} for n, row in enumerate(rows)]
    return responses + responses[::3]


def _make_spans() -> list[dict]:
    offsets = [
        (0, 8),
        (0, 8),
        (0, 20),
        (5, 30),
        (9, 3),
        (-1, 4),
        (4, 4),
        (0, 9999),
        (None, 5),
    ]
    spans = [{"start_char": start, "end_char": end} for start, end in offsets]
    variants = [spans, spans[:2] + [None], None, []]
    return [
        {"response_id": n, "spans": variant}
        for n in range(-1, 25)
        for variant in variants
    ]


def _make_documents() -> list[dict]:
    texts = [
        *TEXTS,
        "pidov " * 110,
        "pidov krodel " * 200,
        *["fresh_term Fresh_term"] * 6,
    ]
    return [
        {
            "doc_id": -n,
            "applicant_id": n % 3,
            "app_year": 2016 if text is None else 2019 + n % 7,
            "data_split": split,
            "phrased_text": text,
            "reader_theme": 9 if text is None else [0, 1, None][n % 3],
            "phrased_at": NEW_YEAR - timedelta(hours=n % 2),
        }
        for n, (split, text) in enumerate(
            (s, t) for s in ("training", "inference") for t in texts
        )
    ]


def _make_embeddings() -> list[dict]:
    prefix = [0.25] * 111
    invalid = [
        None,
        [],
        prefix,
        *([*prefix, last] for last in (None, float("nan"), float("-inf"))),
    ]
    embeddings = [[*prefix, 1.0], *invalid, [0.0] * 112, [0.0] * 112, [40.0] * 112]
    return [
        {"doc_id": -n, "embedding": embedding} for n, embedding in enumerate(embeddings)
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows to append, keyed by table name."""
    rules = [("a a", "a"), ("grün", r"\1 $1"), ("straße", "street"), ("street", "road")]
    phrases = [
        ("x", "", "y", 1),
        ("y", "", "z", 1),
        ("x", "", "x", 1),
        ("x_y", "", "z", 2),
    ]
    phrases.append(("state", "of the of", "mind", 1))
    names = ["Port Ash", "Port Ash Bay", "Ash Port", "?!"]
    return {
        "responses": _make_responses(),
        "entity_spans": _make_spans(),
        "phrased_docs": _make_documents(),
        "doc_vectors": _make_embeddings(),
        "export_files": [
            dict(
                file_id=n,
                file_name="a.csv",
                data_split="training",
                delivered_at=NEW_YEAR,
                csv_text=text,
            )
            for n, text in enumerate(EXPORTS)
        ],
        "sentence_docs": [
            {"essay_id": n, "app_year": 2018 + n, "sentence_lines": sentences}
            for n, sentences in enumerate(SENTENCES)
        ],
        "term_rules": [
            {"rule_no": n - 10, "find_text": term, "put_text": replacement}
            for n, (term, replacement) in enumerate(rules)
        ],
        "word_lists": [
            *({"list_name": "name", "entry": name} for name in names),
            {"list_name": "lemma", "entry": "ordinary", "lemma": None},
        ],
        "saved_phrases": [
            dict(
                first_word=first,
                middle=middle,
                last_word=last,
                pass_no=pass_no,
                score=99.0,
            )
            for first, middle, last, pass_no in phrases
        ],
    }
