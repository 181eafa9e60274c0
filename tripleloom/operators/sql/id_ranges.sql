SELECT label, min(id) AS min_id, max(id) AS max_id, count(*) AS nodes FROM node_index GROUP BY label
