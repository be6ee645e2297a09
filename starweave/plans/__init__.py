"""The jobs: keyed tables, the three music stars, activity analytics and the arrivals star."""
