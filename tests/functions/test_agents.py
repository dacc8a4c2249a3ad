import random
import re

from pyspark.sql import functions as F

from footfall.functions.agents import (
    RULES_PER_BLOCK,
    AgentRule,
    extract_device_model,
    matches_pattern,
    read_rules,
)
from footfall.plans.decoding.agents import with_agent_labels
from footfall.plans.decoding.events import classify_agents_full_catalog
from tests.support import make_row, evaluate, make_df, rows_of, write_tables

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
WINDOWS = (
    f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/130.0 Safari/537.36"
)
IPHONE = f"Mozilla/5.0 (iPhone; CPU iPhone OS 17_4 like Mac OS X) {WEBKIT}"


def android_user_agent(model: str, product_tokens: str) -> str:
    return f"Mozilla/5.0 (Linux; Android 14; {model}) {WEBKIT} {product_tokens} Safari/537.36"


# Synthetic user agents in the formats that real browsers send.
EXPECTED_LABELS = {
    WINDOWS: ["Chrome", "Windows", "Desktop"],
    f"{WINDOWS} Edg/130.0": ["Edge", "Windows", "Desktop"],
    f"{WINDOWS} OPR/115.0": ["Opera", "Windows", "Desktop"],
    "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko": [
        "IE",
        "Windows",
        "Desktop",
    ],
    "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:126.0) Gecko/20100101 Firefox/126.0": [
        "Firefox",
        "Ubuntu",
        "Desktop",
    ],
    "Mozilla/5.0 (Android 14; Mobile; rv:126.0) Gecko/126.0 Firefox/126.0": [
        "Firefox Mobile",
        "Android",
        "Mobile",
    ],
    f"Mozilla/5.0 (Macintosh; Intel Mac OS X) {WEBKIT} Version/17.4 Safari/605.1": [
        "Safari",
        "Mac OS X",
        "Desktop",
    ],
    f"{IPHONE} Version/17.4 Mobile/15E148 Safari/604.1": [
        "Mobile Safari",
        "iOS",
        "Mobile",
    ],
    f"{IPHONE} CriOS/130.0 Mobile/15E148 Safari/604.1": [
        "Chrome Mobile iOS",
        "iOS",
        "Mobile",
    ],
    f"{IPHONE} Mobile/15E148": ["Mobile Safari UI/WKWebView", "iOS", "Mobile"],
    f"{IPHONE} Mobile/15E148 Instagram 330.0": ["Instagram", "iOS", "Mobile"],
    f"Mozilla/5.0 (iPad; CPU OS 17_4) {WEBKIT} Version/17.4 Mobile/15E Safari/604": [
        "Mobile Safari",
        "iOS",
        "Tablet",
    ],
    android_user_agent("QX-1", "Chrome/130.0 Mobile"): [
        "Chrome Mobile",
        "Android",
        "Mobile",
    ],
    android_user_agent("QX-1", "Chrome/130.0"): ["Chrome", "Android", "Tablet"],
    android_user_agent("QX-1; wv", "Chrome/130.0 Mobile"): [
        "Chrome Mobile WebView",
        "Android",
        "Mobile",
    ],
    android_user_agent("SM-T870", "SamsungBrowser/25.0 Chrome/121.0 Mobile"): [
        "Samsung Internet",
        "Android",
        "Mobile",
    ],
    android_user_agent("SM-T870", "SamsungBrowser/25.0 Chrome/121.0"): [
        "Samsung Internet",
        "Android",
        "Tablet",
    ],
    android_user_agent("HarmonyOS; QX-1", "Chrome/99.0 HuaweiBrowser/14.0 Mobile"): [
        "Huawei Browser",
        "HarmonyOS",
        "Mobile",
    ],
    android_user_agent("QX-1", "Chrome/130.0 AcornBrowser/2.0 Mobile"): [
        "AcornBrowser",
        "Android",
        "Mobile",
    ],
    f"{WINDOWS} Avast/130.0": ["Avast Secure Browser", "Windows", "Desktop"],
    "Mozilla/5.0 (X11; Gentoo; Linux) Gecko/20100101 Firefox/128.0 Floorp/11.0": [
        "Floorp",
        "Gentoo",
        "Desktop",
    ],
    "Mozilla/5.0 (Mobile; Nokia_8110_4G; rv:48.0) Firefox/48.0 KAIOS/2.5": [
        "Firefox Mobile",
        "KaiOS",
        "Mobile",
    ],
    "Opera/9.80 (J2ME/MIDP; Opera Mini/9.80; U; en) Presto/2.5": [
        "Opera Mini",
        "Other",
        "Mobile",
    ],
    "Mozilla/5.0 (compatible; Pricewatch/1.2; +https://example.com/about)": [
        "Pricewatch",
        "Other",
        "Desktop",
    ],
    "PostmanRuntime/7.36.0": ["PostmanRuntime", "Other", "Desktop"],
    android_user_agent("BRAVIA 4K", "Chrome/130.0"): ["Chrome", "Android", "Desktop"],
    "Mozilla/5.0 (compatible; Googlebot/2.1)": ["Googlebot", "Other", "Desktop"],
    "Mozilla/5.0 (compatible; Shelfbot/2.1)": ["Shelfbot", "Other", "Desktop"],
    "Googlebot-Image/1.0": ["Googlebot-Image", "Other", "Desktop"],
    android_user_agent("Cubot X30", "Chrome/130.0 Mobile")
    + " OPR/80.0": ["Opera Mobile", "Android", "Mobile"],
    "Mozilla/5.0 (X11; FreeBSD amd64) Gecko/20100101 Firefox/91.0 SeaMonkey/2.53": [
        "SeaMonkey",
        "FreeBSD",
        "Desktop",
    ],
    "Wishlist/3.1 CFNetwork/1494.0 Darwin/23.4.0": ["Wishlist", "iOS", "Desktop"],
    "curl/8.5.0": ["curl", "Other", "Desktop"],
    "": ["Other", "Other", "Desktop"],
    None: ["Unknown", "Unknown", "Unknown"],
}


def get_agent_labels(spark, user_agents, rules):
    df = make_df(spark, "position int, user_agent string", list(enumerate(user_agents)))
    labelled_df = with_agent_labels(df, rules, spread_by=["position"]).drop(
        "user_agent"
    )
    return [labels for _, *labels in rows_of(labelled_df)]


def test_catalog_labels_common_and_rare_user_agents(spark, tmp_path):
    events = [
        make_row(offset, user_agent=agent)
        for offset, agent in enumerate([*EXPECTED_LABELS, WINDOWS])
    ]
    actual = rows_of(
        classify_agents_full_catalog(spark, write_tables(tmp_path, view_events=events))
    )
    assert {agent: labels for agent, *labels, _, _ in actual} == EXPECTED_LABELS
    assert (WINDOWS, *EXPECTED_LABELS[WINDOWS], 2, None) in actual
    assert (
        android_user_agent("QX-1", "Chrome/130.0"),
        "Chrome",
        "Android",
        "Tablet",
        1,
        "QX-1",
    ) in actual


def test_extracts_mobile_device_model(spark):
    expected = {
        IPHONE: "iPhone",
        android_user_agent("Pixel 8 Pro", ""): "Pixel 8 Pro",
        android_user_agent("de-de; QX-1 Build/A1; wv", ""): "QX-1",
        "Mozilla/5.0 (Windows Phone 10.0; Android 6.0.1; Microsoft; Lumia 950)": "Lumia 950",
        "Mozilla/5.0 (Android 14; Mobile; rv:126.0)": None,
        WINDOWS: None,
        None: None,
    }
    assert (
        dict(
            zip(
                expected,
                evaluate(
                    spark, "string", list(expected), extract_device_model("value")
                ),
            )
        )
        == expected
    )


def test_lowest_rule_id_takes_precedence_regardless_of_row_order(spark):
    rows = [
        (20, "browser", "a", "late"),
        (10, "browser", "ab", "early"),
        (5, "os", "b", "it's"),
    ]
    rules = read_rules(
        make_df(spark, "rule_id bigint, facet string, regex string, label string", rows)
    )
    assert get_agent_labels(spark, ["ab", "a", "A"], rules) == [
        ["early", "it's", "Desktop"],
        ["late", "Other", "Desktop"],
        ["Other", "Other", "Desktop"],
    ]


def test_substring_fast_path_matches_regex_search(spark):
    rng = random.Random(2)
    patterns = [
        "ab",
        "a|bc",
        "a.*b",
        "ab.*ba|c",
        "a.*a.*a",
        ".*b",
        "a|",
        "^a",
        "(a|b)c",
        "a.b",
    ]
    texts = ["".join(rng.choices("abc\n\r ", k=rng.randint(0, 6))) for _ in range(500)]
    actual = evaluate(
        spark,
        "string",
        texts,
        F.array(*(matches_pattern(pattern, F.col("value")) for pattern in patterns)),
    )
    assert actual == [
        [bool(re.search(pattern, text)) for pattern in patterns] for text in texts
    ]


def test_rule_matches_at_end_of_long_user_agent(spark):
    labels = get_agent_labels(
        spark,
        ["Toolbar/1 " * 5000 + "Edg/1"],
        [AgentRule("browser", "Toolbar.*Edg/", "Edge")],
    )
    assert labels == [["Edge", "Other", "Desktop"]]


def test_applies_all_rules_in_order_across_blocks(either_size):
    last_rule_id = 2 * RULES_PER_BLOCK
    columns = [
        "id AS rule_id",
        "'os' AS facet",
        "concat('<', id, '>') AS regex",
        "string(id) AS label",
    ]
    rules = read_rules(either_size.range(last_rule_id, -1, -1).selectExpr(*columns))
    actual = get_agent_labels(
        either_size, [f"<{last_rule_id}>", f"<{last_rule_id}> <3>", "none", None], rules
    )
    assert [os_name for _, os_name, _ in actual] == [
        str(last_rule_id),
        "3",
        "Other",
        "Unknown",
    ]
