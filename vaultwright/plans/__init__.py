"""Jobs a data team runs: yearly feed loads, backfills, reloads and mart builds."""
