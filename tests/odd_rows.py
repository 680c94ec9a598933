"""Synthetic edge-case rows for every table."""

import random
from datetime import datetime, timedelta

from tests.support import INF, NAN

START = datetime(2025, 3, 30, 2, 30)
NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -3.5,
    1e12,
    *[10.0, 11.25, 12.0, 12.5, 14.0] * 3,
]
TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        "NA",
        "null",
        "basic",
        "Basic",
        "plus",
        "é",
        "e\u0301",
        "😀a😀-b",
        "#hash",
    ),
    *(
        'say "hi", ok',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        " padded ",
        '"',
        "a\x00b",
    ),
    *(
        "$1,200.50",
        "$5\n",
        "$,",
        "$,.5",
        "$8.",
        "-$5.00",
        "(5)",
        "1e5",
        "1d",
        "10-20",
        "inf",
        ".",
        "-.5",
        "+7",
    ),
    *(
        "a007b12",
        "000",
        "٣ kg",
        "9" * 30,
        "03-14-1990",
        "03141990",
        "3--",
        "1-2-3-4-5",
        "7",
    ),
    *(
        "https://shop.example/7",
        "HTTP://a.example",
        " https://x",
        "https://",
        "https://https://x",
        "httpſ://x",
    ),
]
SENTENCES = [
    *(
        None,
        "",
        " \t\n",
        "\u00a0",
        "\u200b",
        "[MASK]",
        "a[MASK]b [MASK][SEP] [mask] [MA\u200bSK] [PAD]",
    ),
    *(
        "Theol, THEOL théol the\u0301ol!",
        "flo\u00a0sko\u2003nu\x0btal\x85mo",
        "水火 😀 x😀 ##flo $10.50 —",
    ),
    *(
        "a" * 100 + " " + "a" * 101,
        "theol flo " * 300,
        "sko nu tal " * 90,
        "pair " * 255,
        "Parain Doukleol sur",
    ),
]


def _draw(count: int, seed: int, **choices) -> list[dict]:
    """Generate rows by sampling each column from its options. Callables are given the row index instead."""
    rng = random.Random(seed)
    return [
        {
            name: options(i) if callable(options) else rng.choice(options)
            for name, options in choices.items()
        }
        for i in range(count)
    ]


def _moments(count: int) -> list[datetime]:
    return [
        START + timedelta(hours=7 * step, microseconds=step) for step in range(count)
    ]


def account_rows() -> list[dict]:
    rows = _draw(
        300,
        1,
        account=[None, "", "A", "a", *["POOL"] * 3],
        **dict.fromkeys(
            ("home_branch", "tier", "price", "parcel", "url", "birthday", "note"), TEXTS
        ),
        checking=NUMBERS,
        savings=NUMBERS,
        credit_limit=[None] * 30 + NUMBERS,
        visits=[None, -1, 0, 3, 4, 5, 6, 7, 1000, 1001],
        is_active=[None, True, False],
    )
    rows += [rows[0]] * 100 + [
        {},
        {"checking": NAN},
        {"savings": 0.0},
        {"savings": -0.0},
    ]
    rows_with_ids = [{**row, "row_id": 7 * i - 50} for i, row in enumerate(rows)]
    return random.Random(2).sample(rows_with_ids, len(rows_with_ids))


def review_decisions() -> list[dict]:
    rows = _draw(
        3000,
        3,
        decision_id=lambda i: i,
        row_id=[7 * i - 50 for i in range(280, 310)] + [1],
        col_name=[
            "__ROW__",
            "checking",
            "visits",
            "is_active",
            "price",
            "url",
            "fax",
            "Price",
            "",
        ],
        rule_no=range(10),
        accepted=[True, True, False, None],
        decided_at=_moments(3),
    )
    return rows + rows[:200]


def series_readings() -> list[dict]:
    return _draw(
        400,
        4,
        reading_id=lambda i: 3 * i,
        series_id=[-1, *range(30), *[5] * 20],
        taken_at=_moments(12),
        temperature=[None] * 200 + NUMBERS,
        humidity=NUMBERS,
        wind=NUMBERS,
        ozone=[None],
    )


def specimens() -> list[dict]:
    codes = [None, "", "?", "t", "T", " t", "NA", '"', "é", "😀", "～"]
    rows = _draw(
        101,
        5,
        class_name=["harmless", "noxious", "", "Noxious", None],
        **dict.fromkeys(("husk_shape", "scent", "soil"), codes),
        growth=["a", "b"],
        lobe_count=[None, NAN, INF, -0.0, 0.0, 2.0, 2.5, 10.0],
    )
    rows += [{"growth": "new", "lobe_count": 3.0}, {"husk_tint": "x"}]
    return [{**row, "specimen_id": 2 * i} for i, row in enumerate(rows)]


def sentence_pairs() -> list[dict]:
    return _draw(
        150,
        6,
        pair_id=lambda i: i * 37 % 151,
        split_name=["train", "train", "validation", "test", "", "odd/one=1"],
        sentence1=SENTENCES,
        sentence2=SENTENCES,
        label_no=[0, 0, 1, 1, -1, 2, None],
    )


def labelled_images() -> list[dict]:
    noise = random.Random(7).choices(range(256), k=3072)
    invalid = [
        None,
        [],
        noise[:-1],
        [*noise, 0],
        [None, *noise[1:]],
        [*noise[1:], 256],
        [-1, *noise[1:]],
    ]
    return _draw(
        60,
        8,
        image_id=lambda i: 100 - i,
        split_name=["train", "train", "test", ""],
        label_no=[0, 0, 4, 9, 9, 10, -1, None],
        pixels=[[0] * 3072, [255] * 3072, noise, noise[::-1]] * 3 + invalid,
    )


def media_files() -> list[dict]:
    payloads = {
        "a b/one +1%20.PPM": b"P6\n1 1\n255\n\x00\x80\xff",
        "_hidden/.dot.wav": b"RIFF",
        "../up:é=[1]*.Wav": bytes(range(256)),
        "cut.ppm": b"P6\n9 9\n255\n\x00",
        "empty.wav": b"",
        "lost.ppm": None,
        "stray.txt": b"text",
        "notppm": b"text",
    }
    return [
        {"media_path": path, "payload": payload} for path, payload in payloads.items()
    ]


def task_requests() -> list[dict]:
    tasks = [
        *(
            "text-generation",
            "summarization",
            "translation",
            "text-classification",
            " sentiment-analysis ",
        ),
        *(
            "zero-shot-classification",
            "feature-extraction",
            "ner",
            "fill-mask",
            "fill-mask",
            "fill-mask",
        ),
        *(
            "question-answering",
            "image-to-text",
            "image-classification",
            "object-detection",
            "text-to-speech",
        ),
        *(
            "automatic-speech-recognition",
            "audio-classification",
            "image-text-to-text",
            "NER",
            "ner\t",
            "",
            None,
        ),
    ]
    settings = _draw(
        60,
        9,
        top_k=[None, -1, 0, 1, 3],
        num_sequences=[None, 0, 1, 3, 3],
        min_length=[None, 0, 1, 2, 2],
        max_length=[None, 1, 6, 6],
        grouped=[None, True, False],
    )
    rows = _draw(
        700,
        10,
        request_id=lambda i: i - 5,
        sent_at=_moments(9),
        task=tasks,
        **dict.fromkeys(("prompt", "question", "passage"), SENTENCES),
        candidate_labels=[None, "", "flo", "flo, FLO, , sko,nu,  tal, flo, "],
        media_path=[
            None,
            "",
            "https://example.org/x.ppm",
            *(file["media_path"] for file in media_files()),
        ],
        settings=[None, *settings],
    )
    return rows + rows[:50]


def model_outputs() -> list[dict]:
    rows = _draw(
        2000,
        11,
        output_id=lambda i: i,
        run_id=[1, 1, 2],
        phase=["train", "train", "validation", "Train"],
        epoch_no=[1, 2],
        step_no=range(-2, 25),
        logits=[None, [], [None, 1.0], [NAN, 0.0], [INF, 0.0], [0.0, -INF], [2.0]]
        + [[1.0, 1.0], [-0.0, 0.0], [800.0, -900.0], [-900.0, -899.0], [1.0, 3.0, 3.0]]
        * 2,
        label_no=[0, 0, 1, 1, 2, -1, None],
        logged_at=[START],
    )
    return rows + rows[:300]


def delimited_files() -> list[dict]:
    header = "Account,Checking, Visits ,IS  ACTIVE,price,Birthday"
    body = (
        'a,1.5,007,TRUE,"$1,200.50",1-2-3-4\n\n"b ""x""\r\ny",-inf,+3,false,"NA",\r\n'
        "c,1e3,9223372036854775808,true,,\nd,12d,1,true,,\ne,.5,1,y,,\nf, 1,1,true,,\n"
        'g\nh,1,2,true,5" nail,x,surplus\n"i"j,inf,-1,,é\\,--\nk\rl,nan,None,N/A,n/a,NULL\n""\n \ng\n'
    )
    text = f"{header}\n{body}"
    payloads = [
        text.encode(),
        text.encode("utf-8-sig"),
        ("\ufeff\r\n\n" + text.replace(",", ";") + "😀").encode("utf-16-le"),
        ("\ufeff" + text.replace(",", "\t") + "Ā\u0a0aĀ").encode("utf-16-be"),
        text.encode("latin-1"),
        text.encode("utf-16")[:-1],
        b"\xef\xbb\xbf" + text.encode("latin-1"),
        (text + 'm,1,"never closed\nn,2\n').encode(),
        b'"Home\xc2\xa0Branch";"x;y";url\nnorth;1;http://a\n',
        b"url, URL\n1,2\n3\n",
        b"url,url",
        b"a,b;c\td\n1,2\r",
        b"checking\ninf\n-inf\nNA\n",
        header.encode(),
        b"\r\n\n",
        b"\xff\xfe",
        b"",
    ]
    return [
        {
            "file_path": f"_drop {i % 3}/é+{i}%.csv",
            "landed_at": START,
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def documents() -> list[dict]:
    texts = [
        *SENTENCES,
        "<|endoftext|> it's  two  spaces \n\n tab\t ",
        "end  ",
        "Next",
        "\ufeffmark\x00\r\n",
    ]
    return [{"doc_id": i, "text": text} for i, text in enumerate(texts * 2)]


BUILDERS = (
    account_rows,
    review_decisions,
    series_readings,
    specimens,
    sentence_pairs,
    labelled_images,
    media_files,
    task_requests,
    model_outputs,
    delimited_files,
    documents,
)
