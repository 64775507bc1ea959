select record_id, doc
from (select record_id, if(json_valid(body), body, null)::json as doc from capacity_json)
where json_type(doc) = 'OBJECT'
