"""DataFrame operators: cleaning, the star schema, sales measures and
rankings, calendar, customer, basket and mix reports, quality and ingest
audits, approximate reports and models. Each takes DataFrames and returns a
lazy DataFrame; the few that must run an action say so."""
