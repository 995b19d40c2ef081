"""Small input tables that cover edge cases.

All names and texts are synthetic, and the invalid byte sequences are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyglot.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LANGUAGES = ["English", "Old [x]+ 100%", "007", "Русский"]
LONG_WORD = "abcdefghij" * 30
VOCABULARY = [
    *"the and Die cat Cat's hat cats İz ΟΔΟΣ Straße STRASSE well-fed м’яч мʼяч Mикола".split(),
    *"walking talking talkings stalking walkers ǅabc 𐐀𐐨𐐩𐐪 𐐨𐐨𐐩 ｚｅｎ 漢字かな ab12cd_e".split(),
    *[
        "Anna",
        "Anna",
        "ANNA",
        "ко\N{COMBINING ACUTE ACCENT}шка",
        "a--b",
        "x'y-z",
        "é",
        "...",
    ],
    *[LONG_WORD, LONG_WORD[1:], f"{LONG_WORD[:150]}x{LONG_WORD[151:]}"],
    *(
        a + b + c
        for a in ("bar", "kor", "mir")
        for b in "aeiou"
        for c in ("den", "dens", "l", "m")
    ),
]
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name]) for column, type_name in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder):
    rng = random.Random(7)

    def generate_text(num_words):
        weights = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]
        separators = [
            " ",
            " ",
            ", ",
            "\t",
            "\N{NO-BREAK SPACE}",
            "\N{ZERO WIDTH SPACE}",
        ]
        sampled_words = rng.choices(VOCABULARY, weights, k=num_words)
        return "".join(word + rng.choice(separators) for word in sampled_words)

    books, book_lines = _make_books_and_lines(rng, generate_text)
    return write_tables(
        folder,
        languages=[(lang,) for lang in [*LANGUAGES, "Folderless"]],
        stop_words=_stop_words(),
        stop_edits=_make_stop_edits(),
        corpus_files=_make_corpus_files(rng, generate_text),
        books=books,
        book_lines=book_lines,
        book_changes=_make_book_changes(generate_text),
        line_feed=_make_feed_rows(rng, generate_text),
        documents=[
            (1, generate_text(200), "en"),
            (2, "DIE der Katze la", "de"),
            (3, "the de la", "EN"),
            (4, None, "fr"),
            (5, "no language", None),
        ],
    )


def _stop_words():
    english_entries = [
        "The",
        "the",
        "the",
        "and",
        "s",
        "cat's",
        "hat ",
        " ",
        "",
        None,
        "İZ",
        "unseen",
    ]
    return [
        *(("English", entry) for entry in english_entries),
        ("English", "two\nlines"),
        ("English", "\ttabbed"),
        ("007", "die"),
        ("007", "ΟΔΟΣ"),
        ("Русский", None),
        ("Folderless", "cats"),
        *(("Bookless", entry) for entry in ["der", "die", "das", "the", "Well-Fed"]),
        *(("Also bookless", entry) for entry in ["der", "die", "das"]),
    ]


def _make_stop_edits():
    later_ts = BASE_TIMESTAMP + ONE_MICROSECOND
    return [
        (1, "English", "THE", True, later_ts),
        (2, "English", "the", False, BASE_TIMESTAMP),
        (3, "English", "cat", True, BASE_TIMESTAMP),
        (4, "English", "Cat", False, BASE_TIMESTAMP),
        (5, "Old [x]+ 100%", "and", False, BASE_TIMESTAMP),
        (6, "007", None, True, BASE_TIMESTAMP),
        (7, "007", "absent", True, BASE_TIMESTAMP),
    ]


def _make_corpus_files(rng, generate_text):
    file_names = [
        "a, b (x+y) 100%25 [1] {z} - O'Hara & Co.txt",
        "Part: One - Two - Unknown (12).txt",
        "k=v - - dash (123).txt",
        "Кіт - Автор .txt",
        "star*?#.txt",
    ]
    index_content = "\N{BYTE ORDER MARK}same.txt=@x=@y,0\r\nsame.txt=@\rgone.txt=@gone.txt,0\n[x]\n=@"
    contents = {
        **{
            f"{lang}/{name}": f"{generate_text(60)}\n{generate_text(9)}"
            for lang in LANGUAGES
            for name in file_names
        },
        "English/same.txt": "one\r\n\r\ntwo\rthree\n\n",
        "007/same.txt": "one\r\n\r\ntwo\rthree\n\n",
        "English/marked.txt": b"\xef\xbb\xbfab\xffcd\ref \xe2\x82g \xed\xa0\x80 caf\xe9",
        "English/mark only.txt": "\N{BYTE ORDER MARK}",
        "English/two marks.txt": "\N{BYTE ORDER MARK}" * 2 + generate_text(900),
        "English/empty.txt": "",
        "English/blank.txt": "\n",
        "English/digits.txt": "123 ... 456\n",
        "English/unreadable.txt": None,
        "English/upper.TXT": "upper",
        "English/old.txt.bak": "backup",
        "English/misnamed.gz": "not compressed",
        "English/index.ini": index_content,
        "English/second.ini": "same.txt=@same.txt,0",
        "English/_hidden.txt": "hidden",
        "English/_hidden=too.txt": "hidden",
        "English/.hidden.txt": "hidden",
        "English/year=2020/nested.txt": "nested",
        "English/English/nested.txt": "nested",
        "english/case.txt": "unlisted",
        "root.txt": "misplaced",
    }
    return [
        (
            path,
            BASE_TIMESTAMP + timedelta(days=rng.randint(-720, 360)),
            content.encode() if isinstance(content, str) else content,
        )
        for path, content in contents.items()
    ]


def _make_books_and_lines(rng, generate_text):
    timestamps = [
        BASE_TIMESTAMP,
        BASE_TIMESTAMP - ONE_MICROSECOND,
        BASE_TIMESTAMP - timedelta(days=400),
    ]
    books, lines = [], []
    for book_id in range(30):
        lang = "English" if book_id < 14 else rng.choice([*LANGUAGES[1:], ""])
        author = rng.choice(["Ann", "Ann", "ann", "Ann ", "Bo", "Bo", None])
        books.append(
            (book_id, lang, f"Title {book_id}", author, rng.choice(timestamps))
        )
        texts = [author, f"Title {book_id}", "", None]
        texts += [
            generate_text(rng.choice([1, 1, 2, 12])) for _ in range(rng.randint(1, 25))
        ]
        lines += [(book_id, 5_000 * i - 20_000, text) for i, text in enumerate(texts)]
    books += [
        (-5, "Single", None, "Cy", BASE_TIMESTAMP),
        (31, "English", "No lines", "Bo", BASE_TIMESTAMP + timedelta(days=200)),
        (32, "Wordless", "Digits", None, BASE_TIMESTAMP),
        (33, "English", "Misfiled", None, BASE_TIMESTAMP),
        (34, "English", "One word", "Di", BASE_TIMESTAMP),
        (35, "Unsigned", "Exactly two segments", None, BASE_TIMESTAMP),
    ]
    lines += [
        (0, 2**62, generate_text(1_700)),
        (0, 2**62 + 1, "cat hat cathat cathat cathatcathat"),
        (0, -(2**62), "first walkinq"),
        (-5, 1, "each word once"),
        (32, 1, "1 2 3"),
        (33, -1, "der die das Katze " * 5),
        (34, 1, "echo Echo ECHO"),
        (35, 1, "tick tock " * 500),
        (99, 1, "orphan line without a book"),
    ]
    rng.shuffle(lines)
    return books, lines


def _make_book_changes(generate_text):
    earlier_ts = BASE_TIMESTAMP
    later_ts = BASE_TIMESTAMP + timedelta(days=1)
    duplicate_change = (
        1,
        1,
        later_ts,
        False,
        "007",
        f"{generate_text(20)}\r\n{generate_text(20)}",
    )
    return [
        duplicate_change,
        (2, 2, later_ts, True, "English", None),
        (3, 3, earlier_ts, True, "English", None),
        (4, 4, earlier_ts, False, "English", "loses the tie"),
        (5, 77, earlier_ts, True, "English", "removed before it existed"),
        (6, 5, earlier_ts, False, "English", None),
        (7, 99, earlier_ts, False, "Brand new", "adopted orphan"),
        (8, -5, earlier_ts, True, "Single", None),
        (9, 1, earlier_ts, False, "English", "too old"),
        (10, 2, earlier_ts, False, "English", "too old to restore"),
        (11, 3, later_ts, False, "English", "restored"),
        (12, 4, earlier_ts, False, "English", "wins the tie"),
        duplicate_change,
    ]


def _make_feed_rows(rng, generate_text):
    def at_minute(offset):
        return BASE_TIMESTAMP + timedelta(minutes=offset)

    lines = [
        (1, "English", "gap of ten", at_minute(0), at_minute(0)),
        (1, None, "stays one session", at_minute(10), at_minute(10)),
        (1, "English", None, at_minute(20) + ONE_MICROSECOND, at_minute(21)),
        (2, "English", "left", at_minute(-5), at_minute(55)),
        (2, "English", "right", at_minute(12), at_minute(72) + ONE_MICROSECOND),
        (2, "English", "late left bridge", at_minute(4), at_minute(4_000)),
        (3, "English", "from the future", at_minute(3_000), at_minute(1)),
        (3, "Bookless", "timeless", None, at_minute(2_000)),
        (3, None, None, None, at_minute(2_000)),
        (
            4,
            "",
            "old old old",
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            at_minute(3_000),
        ),
    ]
    for _ in range(90):
        event_minute = rng.choice([0, 700, 1_500, 3_000]) + rng.randint(0, 90)
        arrival_minute = event_minute + rng.choice([0, 1, 1, 59, 900])
        sender_and_lang = (rng.randint(5, 7), rng.choice(LANGUAGES[:2]))
        lines.append(
            (
                *sender_and_lang,
                generate_text(10),
                at_minute(event_minute),
                at_minute(arrival_minute),
            )
        )
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return rows + rows[:15]
