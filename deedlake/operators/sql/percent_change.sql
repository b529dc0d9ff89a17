-- From the decimal `earlier` to `later`, computed on whole cents so that ties are exact.
(round(((later - earlier) * 100)::BIGINT * 10000 / nullif((earlier * 100)::BIGINT, 0)) / 100)
    ::DECIMAL(18, 2)
