-- The top-level members of the landed documents.
SELECT line_id, batch_no, member.key AS field_name, member.type AS json_type, member.value
FROM {{landed_lines}} line, json_each(line.document) member
