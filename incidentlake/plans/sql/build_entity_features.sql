-- Output of the build_entity_features job.
-- depends: entity_features
SELECT * FROM entity_features
