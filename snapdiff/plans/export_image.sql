SELECT id, domain, name, description, updated_at, created_at, resource, classification, metadata, permalink, link, owner FROM dataset_history
WHERE sg_image_hash = (SELECT arg_max(sg_image_hash, sg_image_created) FROM dataset_history)
