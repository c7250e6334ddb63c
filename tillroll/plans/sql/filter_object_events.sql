-- Storage notifications that the event rule passes on.
SELECT id, time, detail.bucket.name AS bucket_name, detail.object.key AS object_key
FROM object_events
WHERE source IN ('aws.s3') AND detail_type IN ('Object Created') AND detail.bucket.name IN ('raw-retail-landing-k7q2')
