"""Constants of the data model: bands, nodata code and the British National Grid extent."""

NODATA = -128
N_BANDS = 64
BAND_COLUMNS = [f"A{i:02d}" for i in range(N_BANDS)]

# The 10 m target grid of EPSG:27700 and its extent in metres.
CELL_SIZE = 10
GRID_MAX_E = 700000
GRID_MAX_N = 1300000
BNG_SRID = 27700
WGS84_SRID = 4326

# Grid square sizes, in metres, that have a grid reference.
CHUNK_SIZES = (1000, 5000, 10000, 50000, 100000)
DEFAULT_CHUNK_SIZE = 10000
RESAMPLING_METHODS = ("nearest", "bilinear", "cubic")

# Attempt states in the ingest run log; the first three mean the work item needs no rerun.
DONE_STATUSES = ("succeeded", "no_tiles", "no_data")
