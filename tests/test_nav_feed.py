"""Tests for parsing and landing NAV feed responses. All responses, including malformed ones, are synthetic."""

import json
import random
from pathlib import Path

from fundloom.sources import nav_feed
from tests.support import collect_sorted, make_raw_df, response


def landed(folder: Path) -> dict[str, list[str]]:
    return {
        scheme_dir.name: [part.read_text() for part in scheme_dir.glob("*.csv")]
        for scheme_dir in folder.glob("scheme=*")
    }


def test_summary_classifies_valid_empty_and_malformed_bodies(spark):
    expected_by_body = {
        '{"data":[{"date":"b"},7,{"nav":"1"}]}': ("ok", 3, "b", None),
        '{"data":[]}': ("empty", 0, None, None),
        '{"data":"[1]"}': ("empty", 0, None, None),
        '{"status":"OK"}': ("empty", 0, None, None),
        '{"data":[{"date":"a"}': ("error", 0, None, None),
        '{"data":[1]} trailing': ("error", 0, None, None),
        '{"data":[1]},{"data":[1]}': ("error", 0, None, None),
        '{"data":[1]}]': ("error", 0, None, None),
        '[{"data":[1]}]': ("error", 0, None, None),
        "": ("error", 0, None, None),
    }
    responses = [
        {"fetch_id": i, "http_status": 200, "body": body}
        for i, body in enumerate(expected_by_body)
    ]
    summary_df = nav_feed.summarize_feed(make_raw_df(spark, "nav_feed", responses * 2))
    assert [row[3:] for row in collect_sorted(summary_df)] == list(
        expected_by_body.values()
    )


def random_json(rng: random.Random, depth: int = 0):
    node_type = rng.choice(("plain", "list", "object") if depth < 3 else ("plain",))
    if node_type == "list":
        return [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    if node_type == "object":
        return {
            key: random_json(rng, depth + 1)
            for key in rng.sample(("data", "date", "nav"), 2)
        }
    return rng.choice((None, True, 7, "", "text"))


def test_record_count_matches_python_for_random_json(spark):
    rng = random.Random(1)
    documents = [random_json(rng) for _ in range(5000)]
    responses = [
        {"fetch_id": i, "http_status": 200, "body": json.dumps(body)}
        for i, body in enumerate(documents)
    ]
    summary_df = nav_feed.summarize_feed(make_raw_df(spark, "nav_feed", responses))
    for (_, status, count), document in zip(
        collect_sorted(summary_df, "fetch_id", "status", "record_count"), documents
    ):
        data = document.get("data") if isinstance(document, dict) else None
        assert count == (len(data) if isinstance(data, list) else 0)
        assert (status == "error") == (not isinstance(document, dict))


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_error_status_matches_python_parser_for_mutated_json(spark):
    valid_body = '{"meta":{"a":1,"a":"é"},"data":[{"date":"01-01-2026","nav":"1.5"},{"nav":-2.5e3,"x":null}],"s":true}'
    bodies = [
        mutated
        for head, tail in (
            (valid_body[:pos], valid_body[pos:]) for pos in range(len(valid_body) + 1)
        )
        for mutated in (
            head,
            head + tail[1:],
            valid_body + tail,
            *(head + char + tail for char in "{}[],:\"' \n0N\\"),
        )
    ]
    responses = [
        {"fetch_id": i, "http_status": 200, "body": body}
        for i, body in enumerate(bodies)
    ]
    summary_df = nav_feed.summarize_feed(make_raw_df(spark, "nav_feed", responses))
    assert collect_sorted(summary_df, "fetch_id", "status != 'error'") == list(
        enumerate(map(is_json_object, bodies))
    )


def test_nav_is_rounded_or_null_if_invalid(spark):
    raw_navs = (
        "1.00005",
        "-1.00005",
        "N.A.",
        "1,204.50",
        "100000000",
        "1e-99999999",
        None,
    )
    responses_df = make_raw_df(
        spark, "nav_feed", [response(1, 7, *(("x", nav) for nav in raw_navs))]
    )
    actual = collect_sorted(nav_feed.feed_records(responses_df), "list_position", "nav")
    assert actual == list(enumerate(["1.0001", "-1.0001", *[None] * 5], 1))


def test_refetch_overwrites_only_its_scheme_partition(spark, tmp_path):
    def land_batch(*responses):
        return nav_feed.land_responses(
            make_raw_df(spark, "nav_feed", responses), tmp_path
        )

    initial_df = land_batch(
        response(
            1, 7, ("02-01-2026", "2"), ("01-01-2026", "N.A."), name="A/B & C Fund"
        ),
        response(2, 8, ("01-01-2026", "8"), name="A/B & C Fund"),
        response(3, 8),
        response(4, 9, ("01-01-2026", "9"), status=503),
    )
    assert set(collect_sorted(initial_df, "output_name")) == {
        ("live_nav_a/b_&_c_fund",)
    }
    header = "amfi_code,date,nav\n"
    scheme_8_parts = [header + "8,01-01-2026,8.0000\n"]
    assert landed(tmp_path) == {
        "scheme=7": [header + "7,02-01-2026,2.0000\n7,01-01-2026,\n"],
        "scheme=8": scheme_8_parts,
    }

    land_batch(response(6, 7, ("03-01-2026", "3")), response(7, 8, status=500))
    expected_after_refetch = {
        "scheme=7": [header + "7,03-01-2026,3.0000\n"],
        "scheme=8": scheme_8_parts,
    }
    assert landed(tmp_path) == expected_after_refetch

    assert land_batch(response(5, 7, ("02-01-2026", "99"))).count() == 0
    assert landed(tmp_path) == expected_after_refetch
