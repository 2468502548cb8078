"""Secrets in texts. All credentials, names and addresses here are made up for the tests."""

from __future__ import annotations

import pytest

from country_panel.llm import secret_scan

RANKS = {w: i for i, w in enumerate(["the", "information", "password", "correct", "horse", "dragon", "welcome"], 1)}


def spans(text):
    return [(kind, text[start:end]) for start, kind, end in secret_scan.found_secrets(text, RANKS)]


def test_known_forms():
    key = "0123456789abcdef" * 2
    assert spans(f'é PassWord = "{key}" x') == [("assign", f'PassWord = "{key}'), ("hex", key)]
    assert spans("AKIAABCDEFGHIJKL and AKIASHORT") == [("access", "AKIAABCDEFGHIJKL")]
    assert spans("secret: token: abcdefgh") == []  # the first match takes "token" as its value and is too short
    assert spans("f" * 31) == [] and spans("F" * 40) == []


def test_values_that_are_hard_to_guess_beside_credential_words():
    assert spans("credentials: vK9#xT2$qLw7") == [("guess", "vK9#xT2$qLw7")]
    assert spans("see https://app:zR8w-Qm4v.Lt@db.example/x") == [("guess", "zR8w-Qm4v.Lt")]
    assert spans("the pwd is information. The bearer welcome") == []
    assert spans("pwd: 2019-04-17, passphrase: qwertyuiop, pwd: aaaaaaaaaaaaaaaa") == []


def test_cheapest_segmentations():
    cost = lambda value, **more: secret_scan.guess_cost(value, RANKS, **more)
    assert cost("dragon") < 2 < cost("qzxjvk") and cost("dr4gon") < 3
    assert cost("dragon2019") < cost("dragon7306") < cost("qzxjvk7306")
    assert cost("abcabcabcabcabc") < cost("abcabd") + 2 and cost("asdfghjkl") < cost("aslfgdjkh")
    assert cost("qzxjvk" * 50_000, enough=10) == pytest.approx(10) or cost("qzxjvk" * 50_000, enough=10) < 20
    random = "kX9vQ2mZ7rT4wB8nL5cJ3hF6gD1sA0pY" * 5000
    assert cost(random, enough=10) == 10


def test_dearest_way_is_each_character_alone():
    from itertools import combinations

    value = "horsexkdragon"
    single = secret_scan._alphabet(value)

    def segment(part):
        rank = RANKS.get(part)
        return secret_scan.KIND + min(len(part) * single, secret_scan.log10(rank + 1) if rank else 99)

    ways = ([0, *cuts, len(value)] for k in range(len(value)) for cuts in combinations(range(1, len(value)), k))
    best = min(sum(segment(value[a:b]) for a, b in zip(way, way[1:])) for way in ways)
    assert secret_scan.guess_cost(value, RANKS) <= best + 1e-9
    assert secret_scan.guess_cost(value, RANKS) >= best - 2 * secret_scan.KIND - 1e-9
