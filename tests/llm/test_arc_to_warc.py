"""ARC header lines that don't split into the declared fields."""

from __future__ import annotations

import pytest

from travelpanel.llm.arc_to_warc import arc_records

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def archive(version: int, *heads: str) -> bytes:
    """A made-up ARC file with a record of five bytes under each header."""
    middle = "" if version == 1 else " 200 - - 0 pages.arc"
    block = f"{version} 0 Crawler\n{FIELDS[version]}\n"
    first = f"filedesc://a.arc 0.0.0.0 20060102030405 text/plain{middle} {len(block)}\n{block}\n"
    return (first + "".join(f"{head}{middle} 5\nhello\n" for head in heads)).encode()


@pytest.mark.parametrize("version", [1, 2])
def test_spaces_in_urls_and_types(version):
    heads = ["http://a/b c  d 192.0.2.1 20060102030405 text/html", "http://a/e 192.0.2.1 20060102030405 text/html; charset=utf-8", "http://a/f 192.0.2.1 - text/html"]
    found = [(r["url"], r["archived"], r["mime"], r["payload"]) for r in arc_records(archive(version, *heads))]
    assert found == [
        ("http://a/b c  d", "20060102030405", "text/html", b"hello"),
        ("http://a/e", "20060102030405", "text/html; charset=utf-8", b"hello"),
        ("http://a/f", "-", "text/html", b"hello"),
    ]


def test_unreadable_records():
    good = "http://a/b 192.0.2.1 20060102030405 text/html"
    assert [r["url"] for r in arc_records(archive(1, "http://a/short", good))] == ["http://a/b"]
    with pytest.raises(ValueError, match="no record length"):
        list(arc_records(archive(1, good) + b"http://a/c 192.0.2.1 20060102030405 text/html -\nhello\n"))
