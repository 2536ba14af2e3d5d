import pytest

import cartwright
from cartwright.cli import build_parser, main
from tests.support import collect_multiset


def test_options_are_parsed_using_type_annotations():
    def parse(*args):
        return build_parser().parse_args(args)

    report_args = [
        "--reports",
        "top_products",
        "--parameters",
        '{"top_products": {"k": 2}}',
    ]
    parsed = parse("run_report_suite", "in", *report_args)
    assert (parsed.reports, parsed.parameters) == (
        ["top_products"],
        {"top_products": {"k": 2}},
    )
    assert parse("sample_store", "in", "--fraction", "0.5").fraction == 0.5
    assert parse("generate_store", "in", "--orders", "7").orders == 7
    assert parse("predict_payment_approval", "in", "--no-retrain").retrain is False


@pytest.mark.parametrize("job", cartwright.__all__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_result_is_printed_or_written_to_output(spark, awkward_dir, tmp_path, capsys):
    main(["sales_by_city", awkward_dir])
    assert "total_sales" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    main(["sales_by_city", awkward_dir, "--year", "2024", "--output", output_dir])
    expected_df = cartwright.sales_by_city(spark, awkward_dir, year=2024)
    assert collect_multiset(spark.read.parquet(output_dir)) == collect_multiset(
        expected_df
    )
