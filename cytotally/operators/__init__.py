"""DataFrame transformations: validation, reshaping, cohort selection and exact statistics."""
