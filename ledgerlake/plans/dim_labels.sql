-- Current native labels less flagged addresses.
WITH dim_labels AS (
    SELECT blockchain, creator, address, label_type, label_subtype, project_name AS label, address_name,
           labels_combined_id AS dim_labels_id, inserted_timestamp, modified_timestamp
    FROM address_labels
    WHERE blockchain = 'amuletnet'
      AND address NOT IN (SELECT address FROM address_labels WHERE blockchain = 'amuletnet' AND _is_deleted)
)
SELECT * FROM dim_labels
