import pytest

from geoloom.plans import gazetteer as gz
from helpers import assert_same, duck

CASES = [
    (gz.feature_class_labels, gz.FEATURE_CLASS_LABELS_SQL),
    (gz.place_population_ranks, gz.PLACE_POPULATION_RANKS_SQL),
    (gz.country_top_places, gz.COUNTRY_TOP_PLACES_SQL),
    (gz.country_top_peaks, gz.COUNTRY_TOP_PEAKS_SQL),
    (gz.top_population_dense_ranks, gz.TOP_POPULATION_DENSE_RANKS_SQL),
    (gz.place_serial_ids, gz.PLACE_SERIAL_IDS_SQL),
    (gz.population_quartile_classes, gz.POPULATION_QUARTILE_CLASSES_SQL),
    (gz.nearest_places_to_point, gz.NEAREST_PLACES_TO_POINT_SQL),
    (gz.capital_row_labels, gz.CAPITAL_ROW_LABELS_SQL),
    (gz.world_square_grid, gz.WORLD_SQUARE_GRID_SQL),
    (gz.cell_place_names, gz.CELL_PLACE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium, sql))


def test_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    for job, sql in CASES[:7]:
        assert_same(job(spark, odd), duck(odd, sql))
