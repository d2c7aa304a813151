-- Distinct resource-to-node pairs.
SELECT DISTINCT RESOURCE_ID, NODE_ID FROM resource_nodes
