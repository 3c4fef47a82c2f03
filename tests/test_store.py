"""Tests for the store's file manifest, bucketing and version retention."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cytotally import PublicationConflict, StoreNotLoaded, VersionExpired
from cytotally.cli import main
from cytotally.operators.audits import orphans
from cytotally.operators.frequencies import sample_counts, sample_totals
from cytotally.sources import filesystem
from cytotally.sources.store import StudyStore, open_study
from cytotally.sources.versions import CleanupResult, Versions
from tests.support import iter_plan_nodes, collect_sorted_rows


@pytest.fixture(scope="module")
def eight_buckets(spark, trial_dir, tmp_path_factory):
    store = StudyStore(
        spark, str(tmp_path_factory.mktemp("store") / "étude 100%"), buckets=8
    )
    store.replace(open_study(spark, trial_dir))
    return store


@pytest.fixture
def store(spark, eight_buckets, tmp_path):
    """Return a store copy for tests to corrupt. Like an object store, it has no Hadoop checksums."""
    shutil.copytree(
        eight_buckets.root, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    return StudyStore(spark, str(tmp_path / "copy"))


def list_part_files(store, table):
    version_dir = Path(store.folder_of(store.versions()[-1]))
    return sorted(
        version_dir.glob(f"{table}.parquet/part-*"),
        key=lambda part: part.stat().st_size,
    )


def snapshot(store):
    return {
        file: file.read_bytes()
        for file in Path(store.root).rglob("*")
        if file.is_file()
    }


def corrupt_file(file):
    content = bytearray(file.read_bytes())
    content[len(content) // 2] ^= 0xFF
    file.write_bytes(content)


def test_manifest_lists_every_file_with_row_count(eight_buckets):
    expected = [
        (table, part.name, "intact", pq.read_metadata(part).num_rows)
        for table in eight_buckets.read().tables()
        for part in list_part_files(eight_buckets, table)
    ]
    assert collect_sorted_rows(eight_buckets.check_files()) == sorted(expected)
    assert len(list_part_files(eight_buckets, "cell_counts")) == 8


def test_verify_reports_all_integrity_errors_without_modifying_store(store, capsys):
    truncated_file = list_part_files(store, "subjects")[-1]
    truncated_file.write_bytes(b"")
    list_part_files(store, "samples")[0].unlink()
    corrupt_file(list_part_files(store, "samples")[0])
    corrupt_file(list_part_files(store, "cell_counts")[0])
    project_file = list_part_files(store, "projects")[-1]
    shutil.copy(project_file, project_file.with_name("part-stray.parquet"))

    before = snapshot(store)
    assert collect_sorted_rows(store.verify()) == [
        ("cell_counts", "damaged_file", None),
        ("cell_populations", "intact", 5),
        ("projects", "unlisted_file", None),
        ("samples", "missing_file", None),
        ("subjects", "damaged_file", None),
    ]
    assert main(["verify", store.root, "--lengths-only"]) == 1
    captured = capsys.readouterr()
    assert (
        truncated_file.name in captured.out
        and "projects, subjects, samples: not whole" in captured.err
    )
    assert snapshot(store) == before


def test_recover_restores_latest_intact_version_and_is_idempotent(store):
    intact_version = store.current()
    store.replace(store.read())
    list_part_files(store, "samples")[0].unlink()
    assert [store.recover(), store.recover()] == [intact_version, intact_version]
    assert collect_sorted_rows(store.history(), "version_no", "version")[2:] == [
        (3, intact_version)
    ]


def get_shuffle_partitioning(df):
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    shuffles = (node for node in iter_plan_nodes(plan) if node.nodeName() == "Exchange")
    return " ".join(node.outputPartitioning().toString() for node in shuffles)


@pytest.mark.parametrize(
    "result",
    [
        lambda study: sample_totals(study.cell_counts),
        lambda study: sample_counts(study).frequencies(),
        orphans,
    ],
    ids=["totals", "frequencies", "orphans"],
)
def test_bucketed_counts_are_grouped_and_joined_without_shuffle(
    spark, trial_dir, eight_buckets, as_if_large, result
):
    unbucketed_df, bucketed_df = (
        result(open_study(spark, path)) for path in (trial_dir, eight_buckets.root)
    )
    assert "sample" in get_shuffle_partitioning(
        unbucketed_df
    ) and "sample" not in get_shuffle_partitioning(bucketed_df)
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_corrupt_summary_falls_back_to_unbucketed_read(store, eight_buckets):
    (Path(store.folder_of(store.versions()[-1])) / "summary.json").write_text("{")
    assert collect_sorted_rows(store.read().cell_counts) == collect_sorted_rows(
        eight_buckets.read().cell_counts
    )


def write_version(versions, publish=True):
    version = versions.begin()
    Path(versions.folder_of(version)).mkdir(parents=True)
    Path(versions.folder_of(version), "data").write_bytes(bytes(1000))
    if publish:
        versions.publish(version)
    return version


@pytest.mark.parametrize("order", [1, -1])
def test_first_writer_wins_on_version_number_conflict(
    spark, tmp_path, monkeypatch, order
):
    versions = Versions(spark, str(tmp_path))
    create_marker = filesystem.create_marker
    winning_version, losing_version = sorted(
        write_version(versions, publish=False) for _ in range(2)
    )[::order]

    def create_marker_after_concurrent_publish(*args):
        monkeypatch.undo()
        assert versions.publish(winning_version) == 1
        create_marker(*args)
        assert versions.expire(keep=1).removed == []

    monkeypatch.setattr(
        filesystem, "create_marker", create_marker_after_concurrent_publish
    )
    with pytest.raises(PublicationConflict):
        versions.publish(losing_version)
    assert (
        versions.history() == {1: winning_version}
        and versions.publish(losing_version) == 2
    )


def test_disk_usage_stays_bounded_over_twenty_publications(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    for _ in range(20):
        unpublished_version = write_version(versions, publish=False)
        write_version(versions)
        versions.expire(keep=2)
        assert sum(file.stat().st_size for file in tmp_path.rglob("data")) <= 2000
    assert versions.kept() == [versions.find(19), versions.find(20)]
    assert versions.expire(keep=2) == CleanupResult(removed=[], left=[])
    with pytest.raises(VersionExpired, match="Version 18 of"):
        versions.find(18)
    with pytest.raises(VersionExpired):
        versions.publish(unpublished_version)
    with pytest.raises(StoreNotLoaded, match="no published version 21"):
        versions.find(21)
    with pytest.raises(ValueError):
        versions.expire(keep=0)


def test_expire_treats_rollback_target_as_latest_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    first, second, third = (write_version(versions) for _ in range(3))
    assert versions.publish(first) == 4
    assert versions.expire(keep=2).removed == [versions.folder_of(second)]
    assert versions.kept() == [third, first] and versions.find(1) == first


def test_retained_versions_stay_readable_and_preexisting_dirs_are_only_reported(
    spark, store, capsys
):
    (preexisting_version,) = store.versions()
    study = store.read()
    retention_store = StudyStore(spark, store.root, keep=2)
    expected = collect_sorted_rows(study.samples)
    retention_store.replace(study)
    retained_study = retention_store.replace(store.read())
    retention_store.draft().write({"projects": retained_study.projects})
    retention_store.replace(retained_study)

    assert (
        collect_sorted_rows(retained_study.samples)
        == collect_sorted_rows(store.read(3).samples)
        == expected
    )
    version_dirs = {path.name for path in Path(store.root, "versions").iterdir()}
    assert (
        version_dirs == {preexisting_version, *store.versions()}
        and len(version_dirs) == 3
    )
    assert collect_sorted_rows(store.history(), "version_no", "n_samples") == [
        (1, None),
        (2, None),
        (3, len(expected)),
        (4, len(expected)),
    ]
    assert main(["rollback", store.root, "1"]) == 1
    assert "has expired" in capsys.readouterr().err
    assert main(["rollback", store.root, "3"]) == main(["expire", store.root, "1"]) == 0
    assert store.folder_of(preexisting_version) in capsys.readouterr().out
    assert collect_sorted_rows(retained_study.samples) == expected
