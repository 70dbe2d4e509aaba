"""The command line lists every job and runs one over an input folder."""

from tagloom import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("profile_publish", "tag_user_type", "user_session_stats", "candidate_sample"):
        assert f"{name}:" in out


def test_run_one_job(spark, data_root, tmp_path, capsys):
    assert cli.main(["tag_user_time", f"{data_root}/sf0.001", "--show", "2"]) == 0
    assert "user_time_type" in capsys.readouterr().out
