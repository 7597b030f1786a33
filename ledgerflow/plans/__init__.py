"""Multi-model runs: full builds, gated builds, incremental refreshes and their storage layout."""
