"""Generators for small input tables with a high proportion of edge-case values.

All data is synthetic, including the phone numbers, passwords and malformed lines.
"""

from __future__ import annotations

import base64
import hashlib
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from shopscout.sources.schemas import SHOP_VALUES
from tests.tables import NOON, Row, make_category, make_change_event, make_seller, shop

BIG_ID = 2**53 + 1
SHOP_IDS = [-3, 0, *range(1, 420), BIG_ID]

# (word, synonym group, category) rows. Covers nested and overlapping words, words in two groups or
# with two categories, a duplicate row, and words that can be synonyms but never tokens.
LEXICON = [
    ("面", None, None),
    ("面馆", 1, None),
    ("面馆", 1, None),
    ("面铺", 1, 1),
    ("面铺", 2, None),
    ("小吃", 2, 2),
    ("小吃", None, 1),
    ("刀削面", None, None),
    ("刀削面馆", None, None),
    ("馆子", 3, None),
    ("哈哈", None, None),
    ("住宿", None, 3),
    ("休息", None, 77),
    ("noodles", 4, None),
    ("ramen", 4, 1),
    ("hungry", 5, 1),
    ("peckish", 5, 1),
    ("Diner", 3, 2),
    ("tea house", 3, None),
    ("", 3, None),
    ("#1", None, 2),
]
WORDS = [
    "面",
    "面馆",
    "面铺",
    "小吃",
    "刀削面馆子",
    "哈哈哈",
    "店",
    "山",
    "水",
    "noodles",
    "RAMEN",
    "tea",
    "24h",
    "Éa",
    "ＴＥＡ",
]
NAME_SEPARATORS = [
    "",
    "",
    "",
    " ",
    "(",
    "%",
    "_",
    "\\",
    '"',
    ".",
    "🍜",
    "\n",
    "\t",
    "[a]",
    "İ",
]
TAGS = [
    "wifi",
    "WiFi",
    "安静",
    "a,b",
    "1",
    "#",
    "x\u00a0y",
    "🌿",
    "ｚ",
    *(f"t{i}" for i in range(14)),
]
CLUSTER_CENTRES = [
    (30, 120),
    (30, 120),
    (30.6, 120.4),
    (-17, 179.995),
    (-17, -179.995),
    (89.999, 10),
    (120, 30),
]
PASSWORDS = ["made-up", " made-up", "虚构"]
FORMS = ["register", "login"] * 2 + [
    "seller_down",
    "seller_up",
    "seller_create",
    "category_create",
]
PHONES = ["001", "002", " 002", "003 ", "004", "005", "006"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    shops = [_random_shop(rng, key) for key in SHOP_IDS]
    shops[100:240] = [
        shops[99] | {"id": key, "name": "山水面馆", "seller_id": 1}
        for key in SHOP_IDS[100:240]
    ]
    return {
        "shops": shops,
        "sellers": [
            _random_seller(rng, key) | {"disabled_flag": flag}
            for key, flag in enumerate([0, 0, 0, 0, 1, 2])
        ],
        "categories": [
            make_category(key, sort_weight=rng.choice([-(2**31), -1, 0, 5]))
            for key in range(1, 24)
        ],
        "members": _random_members(rng),
        "lexicon": [
            dict(zip(("word", "synonym_group", "category_id"), row, strict=True))
            for row in LEXICON
        ],
        "shop_requests": _with_duplicates(
            rng, [_random_request(rng, key, shops) for key in range(400)]
        ),
        "row_changes": _with_duplicates(
            rng, [_random_change(rng, 3 * key) for key in range(400)]
        ),
        "shop_writes": [
            random_write(rng, key) for key in rng.sample(range(-50, 2000), 500)
        ],
        "form_posts": [_random_post(rng, key) for key in rng.sample(range(2000), 400)],
        "impressions": [_random_impression(rng, key) for key in range(1500)],
        "training_lines": [_random_line(rng, key) for key in range(2500)],
        "recall_lists": _with_duplicates(
            rng, [_random_recall_list(rng) for _ in range(40)]
        ),
    }


def digest(password: str) -> str:
    """Return the Base64-encoded MD5 hash of a password, as stored in the members table."""
    return base64.b64encode(hashlib.md5(password.encode()).digest()).decode()


def random_write(rng: Random, write_id: int) -> Row:
    """Generate a shop write with a random operation; about half have every value column populated."""
    values = {
        name: value
        for name, value in _random_shop(rng, write_id).items()
        if name in SHOP_VALUES
    }
    values["address"] = rng.choice(
        ["Main Street", " \x01padded\r\n", "\u3000wide\u00a0", " ", ""]
    )
    if rng.random() < 0.5:
        values |= dict.fromkeys(rng.sample(list(values), rng.choice([1, 6, 11, 12])))
    return values | {
        "write_id": write_id,
        "submitted_at": _random_time(rng),
        "op": rng.choice(
            [
                "create",
                "import",
                "replace",
                "patch",
                "patch",
                "upsert",
                "upsert",
                "delete",
                "PATCH",
            ]
        ),
        "shop_id": rng.choice(
            [None, 1, 1, 1, BIG_ID, *range(2, 22), *range(1000, 1015)]
        ),
    }


def _with_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _random_time(rng: Random) -> datetime:
    return NOON + timedelta(
        seconds=rng.randrange(10**6), microseconds=rng.choice([0, 0, 120_001])
    )


def _random_text(rng: Random, max_words: int) -> str:
    return "".join(
        rng.choice(WORDS) + rng.choice(NAME_SEPARATORS)
        for _ in range(rng.randint(0, max_words))
    )


def _random_position(rng: Random) -> Row:
    centre = rng.choice([*CLUSTER_CENTRES, None])
    coords = (
        [f"{coord + rng.uniform(-0.02, 0.02):.6f}" for coord in centre]
        if centre
        else [0, 0]
    )
    return {"latitude": Decimal(coords[0]), "longitude": Decimal(coords[1])}


def _random_shop(rng: Random, shop_id: int) -> Row:
    tags = rng.choices(TAGS, k=rng.randint(0, 4))
    return shop(
        shop_id,
        created_at=rng.choice([None, _random_time(rng)]),
        name=rng.choice(NAME_SEPARATORS) + _random_text(rng, 5),
        remark_score=Decimal(rng.choice([0, 25, 45, 45, 50, 60])) / 10,
        price_per_man=rng.choice([-1, 0, 49, 50, 100, 199, 200]),
        category_id=rng.choice([1, 1, 2, 3, 4, 99]),
        seller_id=rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 99]),
        tags="".join(
            tag + rng.choice([" ", " ", "  ", "\t", "\r\n", "\x0b", "\u3000"])
            for tag in tags
        ).rstrip(" "),
        **_random_position(rng),
    )


def _random_seller(rng: Random, seller_id: int) -> Row:
    return make_seller(
        seller_id,
        remark_score=Decimal(rng.randrange(51)) / 10,
        disabled_flag=rng.choice([0, 0, 0, 1]),
    )


def _random_members(rng: Random) -> list[Row]:
    return [
        {
            "id": member_id,
            "telphone": rng.choice(["001", "003 ", " "]),
            "password": digest(rng.choice(PASSWORDS)),
            "nick_name": f"member {member_id}",
            "gender": rng.choice([0, 1, 2, 3]),
            "age": rng.choice([None, -1, 19, 20, 34, 35, 49, 50]),
        }
        for member_id in [*range(1, 30), BIG_ID]
    ]


def _random_request(rng: Random, request_id: int, shops: list[Row]) -> Row:
    target_shop = rng.choice(shops)
    special_keywords = [
        None,
        "",
        " ",
        "%",
        "%%_",
        "___",
        "面%馆",
        "%a%a%",
        "_",
        "\\",
        "(",
        "hungry",
        "住宿 山",
        "休息",
        "馆子",
    ]
    keyword = rng.choice(
        [
            rng.choice(special_keywords),
            *(_random_text(rng, size) for size in (1, 3, 12)),
            target_shop["name"],
        ]
    )
    shop_position = {
        "latitude": target_shop["latitude"],
        "longitude": target_shop["longitude"],
    }
    remote_position = {"latitude": Decimal(-30), "longitude": Decimal(-60)}
    return rng.choice(
        [_random_position(rng)] * 4
        + [shop_position, shop_position, remote_position, {"latitude": Decimal(1)}]
    ) | {
        "request_id": request_id,
        "requested_at": _random_time(rng),
        "endpoint": rng.choice(["search"] * 7 + ["recommend", "recommend", "Search"]),
        "user_id": rng.choice([None, 9999999, BIG_ID, *range(1, 12), 500]),
        "keyword": keyword,
        "orderby": rng.choice([None, None, None, 1, 0]),
        "category_id": rng.choice([None] * 6 + [1, 2, 99]),
        "tags": rng.choice(
            [None] * 12 + ["", "wifi", "1", "#", "x\u00a0y", target_shop["tags"]]
        ),
    }


def _random_change(rng: Random, seq: int) -> Row:
    table, row = rng.choice(
        [("shop", _random_shop(rng, rng.choice([1, BIG_ID, *range(380, 460)])))] * 12
        + [
            ("seller", _random_seller(rng, rng.choice([2, 3, 4, 99]))),
            ("category", make_category(rng.choice([3, 4, 99]), name=f"renamed {seq}")),
            ("user", {"id": 1}),
        ]
    )
    if rng.random() < 0.1:
        row["id"] = rng.choice(
            [
                None,
                "",
                "n/a",
                " 1",
                "1\n",
                "1.0",
                "+0007",
                "９",
                str(2**63),
                str(-(2**63)),
            ]
        )
    for name in ("remark_score", "price_per_man", "latitude", "disabled_flag"):
        if name in row and rng.random() < 0.2:
            row[name] = rng.choice(
                [
                    None,
                    "",
                    "n/a",
                    "4.50",
                    "4.55",
                    "10",
                    "-0",
                    "1e0",
                    " 1",
                    "+1",
                    "3000000000",
                ]
            )
    if rng.random() < 0.3:
        row["created_at"] = rng.choice(
            ["0000-00-00 00:00:00", "2024-02-30 00:00:00", "2024-03-05", "0", "now"]
        )

    event = make_change_event(
        seq,
        table,
        rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "ALTER"]),
        row,
    )
    after = event["after_columns"]
    extra_cells = [
        None,
        {"name": None, "value": "x"},
        {"name": "name", "value": None},
        {"name": "tags", "value": "twice"},
    ]
    malformed_variants = [
        None,
        after[:5],
        after[::-1],
        after + rng.sample(extra_cells, 2),
        extra_cells + after,
    ]
    return event | {
        "executed_at": _random_time(rng),
        "db_name": rng.choice(["catalog"] * 9 + ["Catalog"]),
        "after_columns": (
            rng.choice(malformed_variants) if rng.random() < 0.3 else after
        ),
    }


def _random_post(rng: Random, post_id: int) -> Row:
    return {
        "post_id": post_id,
        "submitted_at": _random_time(rng),
        "form": rng.choice(FORMS),
        "telphone": rng.choice([None, " ", *PHONES]),
        "password": rng.choice([None, "\t", *PASSWORDS * 2]),
        "nick_name": rng.choice([None, "", " nick ", "\u3000", "名", "nick"]),
        "gender": rng.choice([None, 0, 1, 2, 7]),
        "seller_id": rng.choice([None, 0, 1, 2, 4, 5, 99]),
        "name": rng.choice(
            [
                None,
                " \n",
                "category 1",
                " category 2",
                "Category 1",
                "new",
                "new ",
                "新",
            ]
        ),
        "icon_url": rng.choice([None, "", " /icon.png", "/icon.png"]),
        "sort_weight": rng.choice([None, 0, -5, 9]),
    }


def _random_impression(rng: Random, impression_id: int) -> Row:
    return {
        "impression_id": impression_id,
        "user_id": rng.choice([None, 1, 2]),
        "age": rng.choice([None, -1, 0, 19, 20, 34, 35, 49, 50, 300]),
        "gender": rng.choice([None, "", "m", "F ", *"MF" * 6]),
        "shop_id": rng.choice([None, 1, 1, 2, 3, BIG_ID, 5000]),
        "remark_score": rng.choice(
            [
                None,
                float("nan"),
                float("inf"),
                -0.1,
                5.1,
                *[0.5, 1.0, 2.5, 4.9, 5.0] * 3,
            ]
        ),
        "price_per_man": rng.choice([None, -1, 0, 49, 50, 99, 100, 199, 200]),
        "is_click": rng.choice([None, 2, *[0, 1] * 5]),
    }


def _random_line(rng: Random, line_id: int) -> Row:
    user_id = rng.choice([9999999, BIG_ID, *range(1, 16)])
    shop_id = rng.choice([BIG_ID, 5000, *range(-3, 30)])
    score = rng.randrange(51) / 10
    file_kind, fields = rng.choice(
        [
            ("rating", [user_id, shop_id, rng.randrange(6)]),
            ("rating", [user_id, shop_id, rng.randrange(6)]),
            (
                "raw_feature",
                [
                    user_id,
                    30,
                    rng.choice(["M", " f "]),
                    shop_id,
                    score,
                    80,
                    rng.randrange(2),
                ],
            ),
            (
                "encoded_feature",
                [
                    0,
                    1,
                    0,
                    0,
                    1,
                    0,
                    score / 5,
                    0,
                    0,
                    1,
                    0,
                    int(score + rng.gauss(0, 1) > 2.5),
                ],
            ),
        ]
    )
    if rng.random() < 0.4:
        edge_cases = [
            "",
            " 1",
            "1 ",
            "1\n",
            *"+01 -0 -1 6 4.5 .5 1. 1e-1 1e999 NaN 1d 0x1 １".split(),
        ]
        fields[rng.randrange(len(fields))] = rng.choice(
            [*edge_cases, 2**31, 2**63, "1,1", '1"1']
        )
    csv_line = ",".join(f'"{field}"' for field in fields)
    variants = [
        None,
        "",
        csv_line.replace('"', ""),
        csv_line.replace(",", ";"),
        f",{csv_line},,extra",
    ]
    return {
        "line_id": line_id,
        "file_kind": file_kind,
        "line": rng.choice(variants) if rng.random() < 0.1 else csv_line,
    }


def _random_recall_list(rng: Random) -> Row:
    raw_ids = [
        *map(str, [1, 1, 2, 3, 4, 5, 120, BIG_ID, 5000]),
        " 7 ",
        "+8",
        "-3",
        "\t9",
        "",
        "x",
        "1.5",
        str(2**63),
    ]
    shop_ids = ",".join(rng.choices(raw_ids, k=rng.choice([1, 5, 20, 200])))
    user_id = rng.choice([9999999, 9999999, BIG_ID, 500, *range(1, 15)])
    return {
        "user_id": user_id,
        "shop_ids": (
            shop_ids
            if user_id == 9999999
            else rng.choice([None, "", shop_ids, shop_ids, shop_ids])
        ),
        "written_at": NOON + timedelta(days=rng.randrange(2)),
    }
