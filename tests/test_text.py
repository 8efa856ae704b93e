"""Example-based tests for text analysis and search."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from shopscout.plans import analysis, search, substring
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    read_input_rows,
    write_tables,
)

LONG_NAME = "山水" * 20_000 + " needle"
WORDS = ["研究", "研究生", "生命", "命", "面馆", "刀削面", "三文鱼"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("text"),
        sellers=[make_seller(1), make_seller(2, disabled_flag=1)],
        categories=[make_category(1), make_category(2)],
        lexicon=[
            *({"word": word} for word in WORDS),
            {"word": "面馆", "synonym_group": 1},
            {"word": "noodles", "synonym_group": 1},
            {"word": "sleepy", "category_id": 2},
        ],
        shops=[
            shop(1, name="老刀削面馆(2F)", tags="new busy"),
            shop(2, name="Noodles", latitude=Decimal("30.01"), seller_id=2),
            shop(3, name="Inn 100%", category_id=2, latitude=Decimal(31)),
            shop(4, name="研究生命的三家面馆"),
            shop(5, name="生命 生命 研究 The 24小时三文鱼 3.5折 第二 24h"),
            shop(6, name=LONG_NAME),
            shop(7, name="NOODLES", seller_id=99),
        ],
        shop_requests=[
            make_search_request(1, "noodles"),
            make_search_request(2, "刀削面馆"),
            make_search_request(3, "SLEEPY"),
            make_search_request(4, "面馆", tags="new busy"),
            make_search_request(5, "面馆", tags="busy"),
            make_search_request(6, "needle"),
            make_search_request(7, "i_n%0"),
            make_search_request(8, "山%" * 30 + "absent"),
        ],
    )


def lists(df, key_column, value_fn):
    values_by_key = defaultdict(list)
    for row in df.orderBy("pos").collect():
        values_by_key[row[key_column]].append(value_fn(row))
    return dict(values_by_key)


def test_segmentation_is_fine_grained_for_names_and_coarse_for_keywords(
    spark, data_dir
):
    postings = analysis.name_postings(spark, data_dir).filter("shop_id = 1").collect()
    assert {(row.term, row.doc_len) for row in postings} == {
        (term, 4) for term in ("老", "刀削面", "面馆", "noodles", "2f")
    }

    terms = (
        analysis.keyword_terms(spark, data_dir).filter("keyword = '刀削面馆'").collect()
    )
    assert {row.term for row in terms} == {"刀削面", "馆"}


def test_relevance_search_uses_synonyms_categories_and_single_tags(spark, data_dir):
    hits = lists(
        search.search_relevance(spark, data_dir),
        "request_id",
        lambda row: (row.shop_id, row.distance_m),
    )
    assert hits == {
        1: [(1, 0), (4, 0)],
        2: [(1, 0)],
        3: [(3, 111195)],
        5: [(1, 0)],
        6: [(6, 0)],
        8: [(6, 0)],
    }


def test_substring_search_includes_all_sellers_and_ranks_zero_distance_last(
    spark, data_dir
):
    hits = lists(
        substring.search_substring(spark, data_dir),
        "request_id",
        lambda row: (row.shop_id, row.distance_m),
    )
    assert hits == {
        1: [(2, 1115), (7, 1)],
        2: [(1, 1)],
        4: [(1, 1)],
        6: [(6, 1)],
        7: [(3, 111321)],
    }


def test_full_segmentation_resolves_overlaps_and_tags_numbers(spark, data_dir):
    tokens_df = analysis.name_segmentation_full(spark, data_dir).filter(
        "source = 'shop'"
    )
    tokens_by_id = lists(tokens_df, "text_id", lambda row: f"{row.token}/{row.kind}")

    assert tokens_by_id[4] == [
        "研究/word",
        "生命/word",
        "的/stop",
        "三家/quantity",
        "面馆/word",
    ]
    assert tokens_by_id[5][3:] == [
        "the/stop",
        "24小时/quantity",
        "三文鱼/word",
        "3.5折/quantity",
        "第二/number",
        "24h/latin",
    ]
    assert len(tokens_by_id[6]) == 40_001


# Manually segmented names. The lexicon holds their words plus distractors that cross a correct word boundary.
SEGMENTED_NAMES = [
    "兰州 牛肉 面馆",
    "兰州 牛肉 火锅",
    "重庆 火锅 总店",
    "重庆 面馆",
    "北京 烤鸭 总店",
    "北京 大学 咖啡",
    "大学 生活 超市",
    "生活 超市 三号 店",
    "南京 市场 小吃",
    "南京 长江 大桥 酒店",
    "长江 酒店 二楼",
    "海鲜 市场",
    "上海 鲜花 市场",
    "上海 鲜花 和 蛋糕",
    "蛋糕 的 故事",
    "美发 中心",
    "健身 中心 24小时",
    "美发 会所",
    "健身 会所 第二 分店",
    "小吃 分店 8折",
    "the 咖啡 bar 3f",
    "一百元 烤鸭",
    "三文鱼 寿司 两份",
    "大桥 小吃 街",
]
CROSS_BOUNDARY_WORDS = "肉面 学生 京市 市长 海鲜 花市 发中 发会 心理 店二 三文".split()


def test_full_segmentation_matches_manual_segmentation(spark, tmp_path):
    lexicon_words = {
        word
        for name in SEGMENTED_NAMES
        for word in name.split()
        if re.fullmatch("三文鱼|[^一二两三第0-9a-z]{2,}", word)
    }
    shops = [
        shop(key, name=re.sub(" (?=[^a-z3])", "", name))
        for key, name in enumerate(SEGMENTED_NAMES)
    ]
    input_dir = write_tables(
        tmp_path,
        shops=shops,
        lexicon=[{"word": word} for word in {*lexicon_words, *CROSS_BOUNDARY_WORDS}],
    )

    tokens_by_id = lists(
        analysis.name_segmentation_full(spark, input_dir),
        "text_id",
        lambda row: row.token,
    )

    assert [
        " ".join(tokens_by_id[key]) for key in range(len(SEGMENTED_NAMES))
    ] == SEGMENTED_NAMES


def test_phrase_segmentation_uses_word_classes_table(spark, tmp_path):
    words_by_class = {
        "numeral": ["俩", "〇"],
        "measure": ["桌", " KM "],
        "stop": ["有没有", "NEAR", ""],
        "other": ["火"],
    }
    phrases = ["有没有俩桌火锅", "火锅 near 3km 3kms", "有没有俩桌火锅", None, "？"]
    input_dir = write_tables(
        tmp_path,
        lexicon=[{"word": "火锅"}],
        word_classes=[
            {"word": word, "word_class": name}
            for name, words in words_by_class.items()
            for word in words * 2
        ],
        search_phrases=[
            {"phrase_id": key, "phrase": phrase} for key, phrase in enumerate(phrases)
        ],
    )

    tokens_by_id = lists(
        analysis.phrase_segmentation(spark, input_dir),
        "phrase_id",
        lambda row: f"{row.token}/{row.kind}",
    )

    question_tokens = ["有没有/stop", "俩桌/quantity", "火锅/word"]
    assert tokens_by_id == {
        0: question_tokens,
        1: ["火锅/word", "near/stop", "3km/quantity", "3kms/latin"],
        2: question_tokens,
    }


def test_long_chain_of_overlapping_words_is_fully_segmented(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        lexicon=[{"word": "哈哈"}],
        shop_requests=[make_search_request(1, "哈" * 60_001)],
    )

    assert {
        row.term
        for row in analysis.keyword_terms(spark, input_dir).select("term").collect()
    } == {"哈哈", "哈"}
    token_counts_df = (
        analysis.name_segmentation_full(spark, input_dir).groupBy("token").count()
    )
    assert dict(token_counts_df.collect()) == {"哈哈": 30_000, "哈": 1}


def test_full_segmentation_preserves_alphanumeric_characters_in_order(spark, odd_dir):
    tokens_df = analysis.name_segmentation_full(spark, odd_dir).filter(
        "source = 'shop'"
    )
    tokens_by_id = lists(tokens_df, "text_id", lambda row: row.token)

    for row in read_input_rows(odd_dir, "shops"):
        expected_text = "".join(
            re.findall("[A-Za-z0-9\u4e00-\u9fff]", row["name"])
        ).lower()
        assert (
            "".join(tokens_by_id.get(row["id"], [])).replace(".", "") == expected_text
        )
