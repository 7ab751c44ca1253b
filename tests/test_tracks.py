import pytest

from tests.rows import race
from tests.support import index_by_key
from trapline.plans.tracks import races_with_tracks

CSV_HEADER = "track_id,track_name,country,runup_index,first_bend_tightness_index,width_first_bend_index\n"


def test_loads_tracks_from_csv(spark, tables, tmp_path):
    csv_path = tmp_path / "tracks.csv"
    csv_path.write_text(
        CSV_HEADER + "T2,ÉireVale,IRL,0.1,0.2,0.3\nT1,éirevale,GBR,0.85,,0.8\n"
    )
    data_dir = tables(
        races=[race("1", venue="ÉIRE VALE "), race("2", venue="Eire Vale")]
    )
    joined_df = races_with_tracks(spark, data_dir, tracks_csv=str(csv_path))
    tracks_by_venue = index_by_key(
        joined_df, "venue", "track_id", "runup_index", "first_bend_tightness_index"
    )
    assert tracks_by_venue == {
        "ÉIRE VALE ": ("T1", 0.85, None),
        "Eire Vale": (None, None, None),
    }


def test_rejects_csv_with_reordered_columns(spark, tables, tmp_path):
    csv_path = tmp_path / "tracks.csv"
    csv_path.write_text(
        CSV_HEADER.replace("track_id,track_name", "track_name,track_id")
        + "Testford,T1,GBR,0.1,0.2,0.3\n"
    )
    with pytest.raises(Exception, match="tracks.csv"):
        races_with_tracks(
            spark, tables(races=[race()]), tracks_csv=str(csv_path)
        ).collect()
