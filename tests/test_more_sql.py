"""More jobs against reference SQL."""

import os

import pytest

from geoloom.plans import countries, gazetteer, occurrences, raster
from helpers import assert_same, duck

CASES = [
    (gazetteer.gazetteer_ingest, gazetteer.GAZETTEER_INGEST_SQL),
    (gazetteer.top_places_report, gazetteer.TOP_PLACES_REPORT_SQL),
    (gazetteer.atlas_page_index, gazetteer.ATLAS_PAGE_INDEX_SQL),
    (countries.country_indicator_ranks, countries.COUNTRY_INDICATOR_RANKS_SQL),
    (occurrences.occurrence_sample_exact, occurrences.OCCURRENCE_SAMPLE_EXACT_SQL),
    (raster.raster_tile_load, raster.RASTER_TILE_LOAD_SQL),
    (raster.place_elevation_sample, raster.PLACE_ELEVATION_SAMPLE_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck(folder, sql), rel=1e-9)
