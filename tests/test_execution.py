"""Tests for job execution: input scans, physical plans and storage of intermediate results."""

import re
from unittest.mock import Mock

import pytest

from footfall.files import Folder, materialize, new_work_dir
from footfall.operators import walks
from footfall.plans import messages, navigation, sessions, traffic
from footfall.session import settings
from footfall.sources.exports import ExportReader
from footfall.sources.topics import FolderTopic
from tests.support import assert_rows, get_query_plan, get_shuffle_exchanges


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    views_plan = get_query_plan(traffic.page_view_rollup(spark, sample_data))
    sessions_plan = get_query_plan(sessions.sessions_completed(spark, sample_data))
    assert (
        re.search(r"PushedFilters: .*EqualTo\(event_type,page_view\)", views_plan)
        and "user_id" not in views_plan
    )
    assert (
        re.search(r"PushedFilters: .*In\(event_type", sessions_plan)
        and "page_url" not in sessions_plan
    )


@pytest.mark.parametrize(
    "job",
    [
        sessions.session_activity,
        sessions.checkout_funnel,
        navigation.payment_attribution,
    ],
)
def test_deduplicates_events_in_one_shuffle(spark, sample_data, job):
    shuffles = re.findall(
        r"hashpartitioning\(.*", get_query_plan(job(spark, sample_data))
    )
    assert sum("event_time" in keys and "page_url" in keys for keys in shuffles) == 1


@pytest.mark.parametrize(
    "job", [navigation.page_importance, navigation.checkout_reach_probability]
)
def test_random_walk_iterations_do_not_shuffle_edges_or_leak_cached_rdds(
    spark, odd_data, monkeypatch, job
):
    shuffles = []

    def record_shuffles_and_materialize(df, label):
        shuffles.extend(get_shuffle_exchanges(df))
        return materialize(df, label)

    monkeypatch.setattr(walks, "materialize", record_shuffles_and_materialize)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(spark, odd_data)
    iteration_shuffles = [
        shuffle
        for shuffle in shuffles
        if "shard#" in shuffle and "ENSURE_REQUIREMENTS" in shuffle
    ]
    assert iteration_shuffles and not any(
        "weight#" in shuffle for shuffle in iteration_shuffles
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_page_transitions_use_one_shuffle(spark, sample_data):
    assert (
        len(get_shuffle_exchanges(navigation.page_transitions(spark, sample_data))) == 1
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_data):
    events_df = messages.decode_events(spark, sample_data).where(
        "event_type = 'click' AND event_date > user_id"
    )
    assert (
        sum("from_json" in node for node in get_query_plan(events_df).split("\n\n"))
        == 1
    )


def test_config_overrides_table_path(spark, odd_data, empty_data):
    with settings(
        spark, {"spark.footfall.path.lake_events": f"{odd_data}/lake_events.parquet"}
    ):
        assert not ExportReader(spark, empty_data).lake().isEmpty()
    assert ExportReader(spark, empty_data).lake().isEmpty()


def test_config_limits_lake_reads_to_date_range(spark, odd_data):
    with settings(
        spark,
        {
            "spark.footfall.firstDate": "2025-02-12",
            "spark.footfall.lastDate": "2025-02-13",
        },
    ):
        dates_df = ExportReader(spark, odd_data).lake().select("event_date").distinct()
    assert_rows(dates_df, [("2025-02-12",), ("2025-02-13",)])


def test_file_and_directory_topics_use_same_query_plan(spark, feed):
    feed.send(b"{}")
    topics = feed.topic, FolderTopic(f"{feed.topic.path}/1.parquet")
    directory_plan, file_plan = (
        get_query_plan(topic.read(spark)).split("\n\n")[0] for topic in topics
    )
    assert directory_plan == file_plan and "Exchange" not in file_plan


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_local_session_gets_work_dir_without_setting_checkpoint_dir():
    mock_spark = Mock(
        conf={"spark.master": "local[2]"},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    assert new_work_dir(mock_spark, "numbers").startswith("file:/")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_folder_deletes_only_paths_it_reserved(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    other_folder = Folder(spark, str(tmp_path))
    names = [folder.reserve("own"), other_folder.reserve("foreign")]
    for name in names:
        folder.write_text(name, "text")
        folder.discard(name)
    assert folder.children() == names[1:]
    with pytest.raises(FileExistsError):
        folder.write_text(names[1], "other text")
