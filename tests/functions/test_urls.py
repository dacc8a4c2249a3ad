import random
from urllib.parse import urlsplit

from footfall.functions.urls import domain_country, url_domain
from tests.support import evaluate

EXPECTED_DOMAINS = {
    "https://www.shop.de/ring?x=1": "shop.de",
    "HTTPS://WWW.Shop.DE": "WWW.Shop.DE",
    "https://me:pw@www.shop.es:8443/": "me:pw@shop.es:8443",
    "https://www.awww.b.test#top": "ab.test",
    "https://wwww.ww.test": "www.test",
    " \x01ht\ttp:/\n/w\rww.shop.se?x": "shop.se",
    "//cdn.shop.it/x": "cdn.shop.it",
    "https://lä den_1.prüfung": "lä den_1.prüfung",
    "http://[::1]:80/": "[::1]:80",
    "http://[broken/]": None,
    "http://broken]/": None,
    "shop.de/ring": "",
    "1http://shop.de": "",
    "   ": "",
    "": None,
    None: None,
}
EXPECTED_COUNTRIES = {
    "shop.co.uk": "UK",
    "shop.com": "COM",
    "shop.fr:80": "FR:80",
    "192.0.2.44": "44",
    "shop.it.": "",
    "localhost": None,
    "": None,
    None: None,
}


def test_extracts_domain_from_known_urls(spark):
    assert (
        dict(
            zip(
                EXPECTED_DOMAINS,
                evaluate(spark, "string", list(EXPECTED_DOMAINS), url_domain("value")),
            )
        )
        == EXPECTED_DOMAINS
    )


def test_url_domain_matches_urlsplit(spark):
    rng = random.Random(1)
    url_parts = [
        "http",
        "a+b",
        ":",
        "/",
        "//",
        "://",
        "www.",
        "w",
        ".",
        "de",
        "@",
        "?",
        "#",
        " ",
        "\t",
        "\n",
        "ß",
        "7",
    ]
    urls = ["".join(rng.choices(url_parts, k=rng.randint(1, 9))) for _ in range(5000)]
    expected = [urlsplit(url).netloc.replace("www.", "") for url in urls]
    assert evaluate(spark, "string", urls, url_domain("value")) == expected


def test_derives_country_from_domain_suffix(spark):
    assert (
        dict(
            zip(
                EXPECTED_COUNTRIES,
                evaluate(
                    spark, "string", list(EXPECTED_COUNTRIES), domain_country("value")
                ),
            )
        )
        == EXPECTED_COUNTRIES
    )
