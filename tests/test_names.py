"""Tests for distinguishing misspelled names from unknown names during name repair."""

from tailgauge.quality.names import repair_names
from tests.support import create_dataframe, request, collect_tuples


def test_repairs_only_names_with_an_unambiguous_match(spark):
    known_regions = [{"region": name} for name in ("north-1", "south", "SOUTH")]
    expected = {
        "NORTH-1": "north-1",
        "\tnorth\N{NON-BREAKING HYPHEN}1 ": "north-1",
        "north 1": "north 1",
        "South": "South",
        "SOUTH": "SOUTH",
        None: None,
    }
    requests_df = create_dataframe(
        spark, [request(request_id=name, region=name) for name in expected]
    )

    repaired_df = repair_names(
        requests_df,
        {"region": create_dataframe(spark, known_regions, "deploy_regions")},
    )

    assert repaired_df.count() == len(expected)
    assert dict(collect_tuples(repaired_df, "request_id", "region")) == expected
